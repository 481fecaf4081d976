WITH $book_entries
SELECT frame_id, connection_id, product_id,
    max(price) FILTER (side = 'buy') AS best_bid,
    arg_max(size, price) FILTER (side = 'buy') AS bid_size,
    min(price) FILTER (side = 'sell') AS best_ask,
    arg_min(size, price) FILTER (side = 'sell') AS ask_size
FROM book_frames LEFT JOIN standing USING (frame_id)
WHERE type IN ('snapshot', 'l2update')
GROUP BY ALL
