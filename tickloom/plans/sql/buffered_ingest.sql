WITH $decoded_frames,
$subscriptions
SELECT $tick_columns
FROM valid_frames
SEMI JOIN (SELECT * FROM subscriptions WHERE channel = 'ticker') USING (connection_id, product_id)
QUALIFY frame_id = min(frame_id) OVER (PARTITION BY product_id, trade_id)
