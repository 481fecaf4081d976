-- Runs of ticks without a pause of more than two seconds.
openings AS (
    SELECT *, epoch_us(time) - epoch_us(lag(time) OVER trade_order) > 2000000 AS opens
    FROM ticks WHERE time IS NOT NULL
    WINDOW trade_order AS (PARTITION BY product_id ORDER BY time, trade_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY time) AS burst
    FROM openings
),
bursts AS (
    SELECT product_id, min(time) AS first_time, max(time) AS last_time, count(*) AS tick_count,
        coalesce(sum(last_size) FILTER (last_size > 0), 0) AS volume
    FROM numbered
    GROUP BY product_id, burst
)
