WITH $decoded_frames
SELECT $tick_columns, time::DATE AS trade_date
FROM valid_frames
QUALIFY 1 = row_number() OVER (PARTITION BY product_id, trade_id ORDER BY sequence, $tick_columns)
