WITH $baselines
SELECT product_id, time, count(*) AS tick_count, avg(price) AS price, price_earliest,
    avg(price) / nullif(price_earliest, 0) AS price_norm
FROM ticks JOIN baselines USING (product_id)
WHERE time IS NOT NULL
GROUP BY product_id, time, price_earliest
