WITH $traded
SELECT product_id, window_start, min(price) AS low, max(price) AS high, count(*) AS tick_count
FROM (
    SELECT *, date_trunc('minute', time) - to_minutes(unnest(range(5))) AS window_start FROM traded
)
GROUP BY ALL
HAVING high / low > 1.02
