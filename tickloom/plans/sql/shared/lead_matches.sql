$points,
-- The other products' ticks with the lead's nearest price.
leads AS (
    SELECT time, price FROM points WHERE product_id = 'BTC-USD'
),
neighbours AS (
    SELECT t.product_id, t.trade_id, t.time, t.price, earlier, later,
        later.time IS NULL OR epoch_us(t.time) - epoch_us(earlier.time)
            <= epoch_us(later.time) - epoch_us(t.time) AS takes_earlier
    FROM ticks t
    ASOF LEFT JOIN leads earlier ON t.time >= earlier.time
    ASOF LEFT JOIN leads later ON t.time < later.time
    WHERE t.product_id <> 'BTC-USD'
),
lead_matches AS (
    SELECT product_id, trade_id, time, price,
        CASE WHEN takes_earlier THEN earlier.time ELSE later.time END AS matched_time,
        CASE WHEN takes_earlier THEN earlier.price ELSE later.price END AS matched_price
    FROM neighbours
)
