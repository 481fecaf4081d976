WITH $decoded_frames,
extents AS (
    SELECT product_id, min(trade_id) AS lowest, max(trade_id) AS highest FROM ticks GROUP BY ALL
),
filled AS (
    SELECT * FROM valid_frames JOIN extents USING (product_id)
        ANTI JOIN ticks USING (product_id, trade_id)
    WHERE trade_id BETWEEN lowest AND highest
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, trade_id ORDER BY sequence, $tick_columns)
),
ids AS (
    SELECT *, lag(trade_id) OVER (PARTITION BY product_id ORDER BY trade_id) AS below
    FROM (SELECT product_id, trade_id FROM ticks UNION ALL SELECT product_id, trade_id FROM filled)
)
SELECT product_id, trade_id AS first_id, trade_id AS last_id, 1::BIGINT AS id_count,
    'filled' AS status, time, price
FROM filled
UNION ALL
SELECT product_id, below + 1, trade_id - 1, trade_id - below - 1, 'missing', NULL, NULL
FROM ids WHERE trade_id > below + 1
