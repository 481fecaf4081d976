WITH $lead_matches,
bounded AS (
    SELECT *, abs(epoch_us(matched_time) - epoch_us(time)) <= 10000000 AS is_close
    FROM lead_matches WHERE time IS NOT NULL AND price IS NOT NULL
)
SELECT product_id, trade_id, time, price,
    if(is_close, matched_time, NULL) AS matched_time,
    if(is_close, matched_price, NULL) AS matched_price
FROM bounded
