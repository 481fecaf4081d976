WITH medians AS (
    SELECT product_id, trade_id, time, price, median(price) OVER around AS local_median
    FROM ticks WHERE time IS NOT NULL AND price IS NOT NULL
    WINDOW around AS (
        PARTITION BY product_id ORDER BY time, trade_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    )
)
SELECT *, CASE WHEN price <= 0 THEN 'not_positive' ELSE 'spike' END AS reason
FROM medians
WHERE price <= 0 OR abs(price - local_median) > 0.02 * abs(local_median)
