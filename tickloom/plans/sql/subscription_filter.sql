WITH $json_frames,
$subscriptions,
on_channel AS (
    SELECT frame_id, connection_id,
        CASE WHEN type IN ('snapshot', 'l2update') THEN 'level2' ELSE type END AS channel,
        product_id
    FROM json_frames
)
SELECT * FROM on_channel SEMI JOIN subscriptions USING (connection_id, channel, product_id)
