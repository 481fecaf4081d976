WITH reach AS (
    SELECT *, date_trunc('minute', time) + to_minutes(unnest(range(16))) AS grid_time
    FROM ticks WHERE time IS NOT NULL AND price IS NOT NULL
)
SELECT product_id, grid_time, last(price ORDER BY time, trade_id) AS price, max(time) AS source_time
FROM reach WHERE time <= grid_time
GROUP BY ALL
