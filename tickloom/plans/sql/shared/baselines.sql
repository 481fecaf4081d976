-- Each product's tick with the lowest trade_id.
baselines AS (
    SELECT product_id, time AS time_earliest, price AS price_earliest FROM ticks
    QUALIFY trade_id = min(trade_id) OVER (PARTITION BY product_id)
)
