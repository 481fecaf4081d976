SELECT product_id, trade_id, time, price FROM ticks ORDER BY product_id, trade_id LIMIT 5
