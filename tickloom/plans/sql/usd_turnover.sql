WITH $last_prices,
rated AS (
    SELECT t.product_id, t.time, t.price * last_size AS amount,
        CASE WHEN quote_currency = 'USD' THEN 1 ELSE r.price END AS rate
    FROM traded t
    LEFT JOIN listed_products USING (product_id)
    ASOF LEFT JOIN last_prices r ON quote_currency || '-USD' = r.product_id AND t.time >= r.time
    WHERE last_size > 0
)
SELECT product_id, time::DATE AS trade_date, count(*) AS trade_count,
    count(*) - count(rate) AS unconverted_count, sum(amount * rate) AS usd_turnover
FROM rated
GROUP BY ALL
