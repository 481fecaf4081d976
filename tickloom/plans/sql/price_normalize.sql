WITH $rebased
SELECT *, row_number() OVER (ORDER BY time NULLS LAST, product_id, trade_id) AS time_rank
FROM rebased
