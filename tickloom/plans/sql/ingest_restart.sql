WITH $decoded_frames
SELECT frame_id,
    CASE WHEN f.reason IS NOT NULL THEN 'rejected'
         WHEN v.trade_id IS NULL THEN 'ignored'
         WHEN frame_id IN (SELECT frame_id FROM ingested) THEN 'stored'
         ELSE 'duplicate' END AS outcome,
    v.product_id, v.trade_id
FROM decoded_frames f LEFT JOIN valid_frames v USING (frame_id)
