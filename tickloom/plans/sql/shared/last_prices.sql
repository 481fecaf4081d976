$traded,
-- The last price of each product and exact time.
last_prices AS (
    SELECT product_id, time, arg_max(price, trade_id) AS price FROM traded GROUP BY ALL
)
