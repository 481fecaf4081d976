-- The first admissible staged row of each key, and those whose key is new.
admitted AS (
    SELECT * FROM staged_ticks
    WHERE trade_id IS NOT NULL AND length(product_id) <= 10 AND coalesce(length(side), 0) <= 10
),
winners AS (
    SELECT * FROM admitted
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, trade_id ORDER BY batch_id, sequence, $tick_columns
    )
),
added AS (
    SELECT * FROM winners ANTI JOIN ticks USING (product_id, trade_id)
)
