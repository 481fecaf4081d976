$json_frames,
-- Each book's frames from its first snapshot on, with the snapshot that they build on, and the
-- usable entries of its snapshots and updates.
book_frames AS (
    SELECT *, max(frame_id) FILTER (type = 'snapshot')
        OVER (PARTITION BY connection_id, product_id ORDER BY frame_id) AS start_id
    FROM json_frames WHERE product_id IS NOT NULL
    QUALIFY start_id IS NOT NULL
),
change_lists AS (
    SELECT connection_id, product_id, start_id, frame_id, CASE type
        WHEN 'snapshot' THEN [['buy', e ->> 0, e ->> 1] FOR e IN json_extract(doc, '$.bids[*]')]
                          || [['sell', e ->> 0, e ->> 1] FOR e IN json_extract(doc, '$.asks[*]')]
        ELSE [[e ->> 0, e ->> 1, e ->> 2] FOR e IN json_extract(doc, '$.changes[*]')]
    END AS changes
    FROM book_frames WHERE type IN ('snapshot', 'l2update')
),
entries AS (
    SELECT connection_id, product_id, start_id, frame_id, place, entry[1] AS side,
        try_cast(entry[2] AS DOUBLE) AS price, try_cast(entry[3] AS DOUBLE) AS size
    FROM (
        SELECT *, unnest(changes) AS entry, generate_subscripts(changes, 1) AS place
        FROM change_lists
    )
    WHERE side IN ('buy', 'sell') AND isfinite(price) AND isfinite(size)
),
-- The levels that stand after each of those frames.
standing AS (
    SELECT seen.frame_id, side, price, last(size ORDER BY entries.frame_id, place) AS size
    FROM book_frames seen JOIN entries
        ON entries.start_id = seen.start_id AND entries.frame_id <= seen.frame_id
    GROUP BY ALL
    HAVING last(entries.size ORDER BY entries.frame_id, place) > 0
)
