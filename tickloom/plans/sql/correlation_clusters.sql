WITH RECURSIVE $points,
$matrix,
links AS MATERIALIZED (
    SELECT product_a, product_b FROM matrix WHERE corr >= 0.9 OR product_a = product_b
),
reachable (product_a, other) AS (
    SELECT * FROM links
    UNION
    SELECT r.product_a, l.product_b FROM reachable r JOIN links l ON r.other = l.product_a
)
SELECT product_a AS product_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) - 1 FROM links WHERE links.product_a = reachable.product_a) AS link_count
FROM reachable
GROUP BY product_a
