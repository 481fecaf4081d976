WITH $decoded_frames,
latencies AS (
    SELECT connection_id, epoch_us(received_at) - epoch_us(time) AS latency
    FROM decoded_frames WHERE type = 'ticker' AND time IS NOT NULL
)
SELECT connection_id, count(*) AS frame_count,
    count(*) FILTER (latency > 60000000) AS late_count,
    count(*) FILTER (latency < 0) AS negative_count,
    list(latency ORDER BY latency)[(count(*) + 1) // 2] AS median_us,
    list(latency ORDER BY latency)[(99 * count(*) + 99) // 100] AS p99_us,
    max(latency) AS max_us
FROM latencies
GROUP BY connection_id
