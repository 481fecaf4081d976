WITH RECURSIVE $traded,
steps AS MATERIALIZED (
    SELECT product_id, time, avg(price) AS price,
        row_number() OVER (PARTITION BY product_id ORDER BY time) AS step
    FROM traded GROUP BY product_id, time
),
smoothed AS (
    SELECT *, price AS ema FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, s.price + (p.ema - s.price) * pow(0.5, (epoch_us(s.time) - epoch_us(p.time)) / 3e8)
    FROM smoothed p JOIN steps s ON s.product_id = p.product_id AND s.step = p.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
