SELECT product_id, trade_id, try_cast(trade_id AS INT) AS trade_id_int,
    try_cast(COLUMNS('price|_24h|_30d|best_|last_size') AS FLOAT),
    try_cast(price AS FLOAT)::DOUBLE - price AS price_error
FROM ticks
