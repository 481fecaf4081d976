WITH $decoded_frames
SELECT product_id,
    CASE WHEN s.trade_id IS NULL THEN 'feed_only'
         WHEN f.trade_id IS NULL THEN 'store_only'
         WHEN (f.price, f.last_size, f.side, f.time)
             IS NOT DISTINCT FROM (s.price, s.last_size, s.side, s.time) THEN 'equal'
         ELSE 'differs' END AS status,
    count(*) AS key_count, min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id
FROM ingested f FULL JOIN ticks s USING (product_id, trade_id)
GROUP BY ALL
