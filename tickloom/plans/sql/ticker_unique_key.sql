WITH versions AS (
    SELECT $tick_columns, count(*) AS copies FROM staged_ticks
    WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY ALL
)
SELECT $tick_columns,
    (sum(copies) OVER trade)::BIGINT AS copy_count, count(*) OVER trade AS version_count
FROM versions
WINDOW trade AS (PARTITION BY product_id, trade_id)
QUALIFY 1 = row_number() OVER (PARTITION BY product_id, trade_id ORDER BY sequence, $tick_columns)
