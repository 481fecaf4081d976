WITH $points,
$matrix,
samples AS (
    SELECT product_b AS product_id, x, y, time < TIMESTAMP '2024-03-01' AS is_train
    FROM paired WHERE product_a = 'BTC-USD' AND product_b <> 'BTC-USD'
),
fits AS (
    SELECT product_id, regr_slope(y, x) AS slope, avg(y) - regr_slope(y, x) * avg(x) AS intercept
    FROM samples WHERE is_train
    GROUP BY product_id
    HAVING min(x) < max(x)
)
SELECT product_id, count(*) FILTER (is_train) AS train_count,
    count(*) FILTER (NOT is_train) AS test_count, slope, intercept,
    sqrt(avg(pow(y - intercept - slope * x, 2)) FILTER (is_train)) AS train_rmse,
    sqrt(avg(pow(y - intercept - slope * x, 2)) FILTER (NOT is_train)) AS test_rmse
FROM samples LEFT JOIN fits USING (product_id)
GROUP BY ALL
