WITH $traded,
peaks AS (
    SELECT *, max(price) OVER (PARTITION BY product_id ORDER BY time, trade_id) AS peak FROM traded
),
troughs AS (
    SELECT * FROM peaks
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id ORDER BY price / peak, time, trade_id)
)
SELECT product_id, min(t.time) FILTER (t.price = low.peak) AS peak_time, low.peak AS peak_price,
    low.time AS trough_time, low.price AS trough_price, 1 - low.price / low.peak AS drawdown,
    min(t.time) FILTER (
        low.price < low.peak AND t.price >= low.peak
        AND (t.time, t.trade_id) > (low.time, low.trade_id)
    ) AS recovered_at
FROM troughs low JOIN traded t USING (product_id)
GROUP BY product_id, low.peak, low.time, low.price
