WITH $traded,
hours AS (
    SELECT date_trunc('hour', time) AS hour_start, product_id,
        last(price ORDER BY time, trade_id) / first(price ORDER BY time, trade_id) AS growth
    FROM traded GROUP BY ALL
)
SELECT hour_start, CASE WHEN growth > 1 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (
        PARTITION BY hour_start, growth > 1 ORDER BY sign(1 - growth) * growth, product_id
    )::INT AS mover_rank,
    product_id, growth
FROM hours WHERE growth <> 1
QUALIFY mover_rank <= 3
