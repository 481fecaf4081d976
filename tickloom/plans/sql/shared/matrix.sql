$panel,
-- The correlation of every two columns of the panel.
paired AS (
    SELECT time, a.product_id AS product_a, b.product_id AS product_b, a.price AS x, b.price AS y
    FROM panel a JOIN panel b USING (time)
),
matrix AS (
    SELECT product_a, product_b, $pearson AS corr, count(*) AS sample_count
    FROM paired
    GROUP BY product_a, product_b
)
