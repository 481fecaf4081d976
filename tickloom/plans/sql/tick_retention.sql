WITH rounded AS (
    SELECT *, $nearest_second AS time_s, coalesce(time_s < '2024-02-29', false) AS expired FROM ticks
)
SELECT product_id, trade_id, 'tick' AS tier, time, 1::BIGINT AS tick_count, price
FROM rounded WHERE NOT expired
UNION ALL
SELECT product_id, min(trade_id), 'second', time_s, count(*), avg(price)
FROM rounded WHERE expired
GROUP BY product_id, time_s
