SELECT batch_id, product_id, trade_id, side,
    CASE WHEN product_id IS NULL THEN 'product_id'
         WHEN trade_id IS NULL THEN 'trade_id'
         WHEN length(product_id) > 10 THEN 'product_id'
         ELSE 'side' END AS bad_column,
    CASE WHEN product_id IS NULL OR trade_id IS NULL THEN 'missing_key'
         ELSE 'too_long' END AS reason
FROM staged_ticks
WHERE product_id IS NULL OR trade_id IS NULL OR length(product_id) > 10 OR length(side) > 10
