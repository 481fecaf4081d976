WITH $rebased,
lines AS (
    SELECT 'head' AS preview, row_number() OVER (ORDER BY product_id, trade_id)::INT AS line_no, *
    FROM (SELECT * FROM rebased ORDER BY product_id, trade_id LIMIT 5)
    UNION ALL
    SELECT 'tail', row_number() OVER (ORDER BY time, product_id, trade_id)::INT, *
    FROM (
        SELECT * FROM rebased WHERE time IS NOT NULL
        ORDER BY time DESC, product_id DESC, trade_id DESC LIMIT 5
    )
)
SELECT * EXCLUDE (time_earliest) FROM lines
