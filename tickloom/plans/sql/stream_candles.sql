WITH $decoded_frames
SELECT product_id, date_trunc('minute', time) AS bar_start,
    first(price ORDER BY time, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY time, trade_id) AS close, sum(greatest(last_size, 0)) AS volume,
    count(*) AS tick_count
FROM ingested WHERE time IS NOT NULL AND price > 0
GROUP BY ALL
