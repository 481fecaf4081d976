$book_entries,
-- The levels that stand after each book's last frame.
books AS (
    SELECT connection_id, product_id, side,
        row_number() OVER (
            PARTITION BY connection_id, product_id, side
            ORDER BY CASE side WHEN 'buy' THEN -price ELSE price END
        )::INT AS depth_rank,
        price, size
    FROM standing JOIN (
        SELECT connection_id, product_id, max(frame_id) AS frame_id FROM book_frames GROUP BY ALL
    ) USING (frame_id)
)
