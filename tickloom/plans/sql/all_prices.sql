SELECT product_id, time, price FROM ticks
