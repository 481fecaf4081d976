WITH $points,
$matrix
SELECT time::DATE AS trade_date, product_a, product_b, count(*) AS sample_count, $pearson AS corr
FROM paired WHERE product_a > product_b
GROUP BY trade_date, product_a, product_b
