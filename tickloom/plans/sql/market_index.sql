WITH $traded,
$baselines,
levels AS (
    SELECT product_id, $nearest_second AS time_s, avg(price) / max(price_earliest) AS level
    FROM traded JOIN baselines USING (product_id)
    WHERE ends_with(product_id, '-USD') AND price_earliest > 0
    GROUP BY ALL
),
cells AS (
    SELECT time_s, unnest((SELECT list(DISTINCT product_id) FROM levels)) AS product_id
    FROM (SELECT DISTINCT time_s FROM levels)
)
SELECT c.time_s, count(*) AS member_count, avg(level) AS index_level
FROM cells c ASOF JOIN levels l ON c.product_id = l.product_id AND c.time_s >= l.time_s
GROUP BY c.time_s
