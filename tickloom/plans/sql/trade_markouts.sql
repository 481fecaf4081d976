WITH $traded,
trades AS (
    SELECT product_id, lower(trim(side)) AS side, time, price, unnest([1, 10, 60]) AS horizon_s
    FROM traded WHERE lower(trim(side)) IN ('buy', 'sell')
),
quotes AS (
    SELECT product_id, time, arg_max((best_bid + best_ask) / 2, trade_id) AS midpoint
    FROM ticks WHERE time IS NOT NULL AND best_bid > 0 AND best_bid <= best_ask
    GROUP BY ALL
)
SELECT t.product_id, side, horizon_s, count(*) AS trade_count, avg(midpoint / price) AS mean_ratio
FROM trades t
ASOF JOIN quotes q ON t.product_id = q.product_id AND t.time + to_seconds(horizon_s) >= q.time
GROUP BY ALL
