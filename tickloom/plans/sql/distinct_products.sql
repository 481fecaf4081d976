SELECT DISTINCT product_id FROM ticks
