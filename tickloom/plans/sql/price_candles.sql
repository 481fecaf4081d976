WITH $traded
SELECT width_s, product_id, time_bucket(to_seconds(width_s), time) AS bar_start,
    first(price ORDER BY time, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY time, trade_id) AS close, sum(greatest(last_size, 0)) AS volume,
    sum(price * last_size) FILTER (last_size > 0) / sum(last_size) FILTER (last_size > 0) AS vwap,
    count(*) AS tick_count
FROM (SELECT *, unnest([60, 3600, 86400]) AS width_s FROM traded)
GROUP BY ALL
