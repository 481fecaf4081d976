WITH plain AS (
    SELECT *, coalesce(lower(trim(side)), '') AS taker, greatest(last_size, 0) AS size,
        best_bid > 0 AND best_ask > 0 AS has_quotes
    FROM ticks WHERE time IS NOT NULL
)
SELECT product_id, date_trunc('hour', time) AS hour_start, count(*) AS tick_count,
    count(*) FILTER (has_quotes AND best_bid <= best_ask) AS quote_count,
    count(*) FILTER (has_quotes AND best_bid > best_ask) AS crossed_count,
    avg(10000 * (best_ask - best_bid) / nullif((best_ask + best_bid) / 2, 0))
        FILTER (has_quotes AND best_bid <= best_ask) AS mean_spread_bps,
    sum(if(taker = 'buy', size, 0)) AS buy_volume,
    sum(if(taker = 'sell', size, 0)) AS sell_volume,
    sum(if(taker IN ('buy', 'sell'), 0, size)) AS unknown_volume
FROM plain
GROUP BY ALL
