SELECT time, price FROM ticks WHERE product_id = 'BTC-USD'
