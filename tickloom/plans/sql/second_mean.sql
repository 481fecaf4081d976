WITH $rebased_seconds
SELECT time_s, price, tick_count FROM seconds WHERE product_id = 'BTC-USD' ORDER BY time_s
