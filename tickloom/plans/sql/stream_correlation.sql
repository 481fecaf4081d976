WITH levels AS (
    SELECT product_id, date_trunc('minute', time) AS minute_start, avg(price) AS level
    FROM ticks WHERE time IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.level AS x, b.level AS y
    FROM levels a JOIN levels b USING (minute_start)
)
SELECT product_a, product_b, count(*) AS sample_count, $pearson AS corr
FROM paired WHERE product_a > product_b
GROUP BY product_a, product_b
HAVING count(*) >= 3
