WITH $traded,
durations AS (
    SELECT *, epoch_us(coalesce(lead(time) OVER same_day, time::DATE + INTERVAL 1 DAY))
        - epoch_us(time) AS stood_us
    FROM traded
    WINDOW same_day AS (PARTITION BY product_id, time::DATE ORDER BY time, trade_id)
)
SELECT product_id, time::DATE AS trade_date, sum(price * stood_us) / sum(stood_us) AS twap,
    avg(price) AS mean_price, sum(stood_us)::BIGINT AS covered_us
FROM durations
GROUP BY ALL
