WITH $period_returns,
paired AS (
    SELECT width_s, a.product_id AS product_a, b.product_id AS product_b,
        a.change AS x, b.change AS y
    FROM period_returns a JOIN period_returns b USING (width_s, period)
)
SELECT width_s, product_a, product_b, count(*) AS sample_count, $pearson AS corr
FROM paired WHERE product_a > product_b
GROUP BY width_s, product_a, product_b
HAVING count(*) >= 3
