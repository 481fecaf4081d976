WITH $staged_winners,
stored AS (
    SELECT *, first(price) OVER (PARTITION BY product_id ORDER BY trade_id) AS price_earliest
    FROM (SELECT * FROM ticks UNION ALL SELECT $tick_columns FROM added)
)
SELECT product_id, $nearest_second AS time_s, count(*) AS tick_count, avg(price) AS price,
    avg(price) / nullif(max(price_earliest), 0) AS price_norm
FROM stored WHERE time IS NOT NULL
GROUP BY ALL
