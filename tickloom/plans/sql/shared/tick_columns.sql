type, sequence, product_id, price, open_24h, volume_24h, low_24h, high_24h, volume_30d,
    best_bid, best_ask, side, time, trade_id, last_size
