WITH $baselines
SELECT product_id, min(trade_id) AS trade_id, time_earliest, price_earliest,
    min(time) AS min_time, count(*) AS tick_count
FROM ticks JOIN baselines USING (product_id)
GROUP BY ALL
