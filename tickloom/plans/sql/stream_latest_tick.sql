SELECT product_id, trade_id, time, price, best_bid, best_ask,
    price / nullif(open_24h, 0) AS growth_24h, count(*) OVER product AS tick_count
FROM ticks
WINDOW product AS (PARTITION BY product_id)
QUALIFY trade_id = max(trade_id) OVER product
