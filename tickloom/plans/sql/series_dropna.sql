WITH $points
SELECT time, price FROM points WHERE product_id = 'BTC-USD'
