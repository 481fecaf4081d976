SELECT product_id, count(*) AS tick_count, count(DISTINCT time::DATE) AS date_count,
    count(*) - count(time) AS untimed_count, min(trade_id) AS min_trade_id,
    max(trade_id) AS max_trade_id, sum(price) AS price_sum
FROM ticks
GROUP BY product_id
