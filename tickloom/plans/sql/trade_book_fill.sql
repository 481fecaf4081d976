WITH $book_entries,
trades AS (
    SELECT frame_id, connection_id, product_id, doc ->> 'side' AS side,
        try_cast(doc ->> 'price' AS DOUBLE) AS price,
        try_cast(doc ->> 'last_size' AS DOUBLE) AS last_size
    FROM book_frames
    WHERE type = 'ticker' AND side IN ('buy', 'sell')
        AND isfinite(price) AND price > 0 AND isfinite(last_size) AND last_size > 0
),
takings AS (
    SELECT frame_id, standing.price AS level,
        least(size, last_size - coalesce(sum(size) OVER better, 0)) AS taken
    FROM trades JOIN standing USING (frame_id)
    WHERE standing.side <> trades.side
    WINDOW better AS (
        PARTITION BY frame_id ORDER BY if(trades.side = 'buy', standing.price, -standing.price)
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY taken > 0
)
SELECT trades.*, coalesce(sum(taken), 0) AS filled_size, sum(taken * level) / sum(taken) AS book_price
FROM trades LEFT JOIN takings USING (frame_id)
GROUP BY ALL
