$baselines,
-- Every tick's price over its product's baseline.
rebased AS (
    SELECT product_id, trade_id, time, price, time_earliest, price_earliest,
        price / nullif(price_earliest, 0) AS price_norm
    FROM ticks JOIN baselines USING (product_id)
)
