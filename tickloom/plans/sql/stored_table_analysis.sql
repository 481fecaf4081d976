WITH $decoded_frames,
selections AS (
    SELECT 'all' AS selection, * FROM ingested WHERE time IS NOT NULL
    UNION ALL
    SELECT 'one', * FROM ingested WHERE product_id = 'BTC-USD' AND time::DATE = '2024-02-27'
)
SELECT selection, product_id, $nearest_second AS time_s, count(*) AS tick_count, avg(price) AS price
FROM selections
GROUP BY ALL
