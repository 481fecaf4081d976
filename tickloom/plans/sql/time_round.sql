SELECT product_id, trade_id, time, $nearest_second AS time_s FROM ticks
