WITH $rebased
SELECT * FROM rebased WHERE time IS NOT NULL
QUALIFY row_number() OVER (ORDER BY time DESC, product_id DESC, trade_id DESC) <= 5
ORDER BY time, product_id, trade_id
