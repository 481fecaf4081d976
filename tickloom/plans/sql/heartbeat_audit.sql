WITH $decoded_frames,
beats AS (
    SELECT *, epoch_us(time) - epoch_us(lag(time) OVER in_time) AS silence
    FROM decoded_frames
    WHERE type = 'heartbeat' AND product_id IS NOT NULL AND last_trade_id IS NOT NULL
        AND time IS NOT NULL
    WINDOW in_time AS (PARTITION BY connection_id, product_id ORDER BY time)
),
streams AS (
    SELECT connection_id, product_id, count(DISTINCT time) AS beat_count,
        nullif(max(silence), 0) AS longest_silence_us,
        min(last_trade_id) AS lowest, max(last_trade_id) AS highest
    FROM beats GROUP BY ALL
)
SELECT s.connection_id, s.product_id, beat_count, longest_silence_us,
    highest - lowest AS expected_trades,
    count(DISTINCT trade_id) AS received_trades,
    highest - lowest - count(DISTINCT trade_id) AS missed_trades
FROM streams s
LEFT JOIN decoded_frames t ON t.type = 'ticker' AND t.connection_id = s.connection_id
    AND t.product_id = s.product_id AND trade_id > lowest AND trade_id <= highest
GROUP BY s.connection_id, s.product_id, beat_count, longest_silence_us, highest, lowest
