$baselines,
-- Mean prices per nearest second, over their product's baseline.
seconds AS (
    SELECT product_id, $nearest_second AS time_s, count(*) AS tick_count, avg(price) AS price
    FROM ticks WHERE time IS NOT NULL
    GROUP BY ALL
),
rebased_seconds AS (
    SELECT *, price / nullif(price_earliest, 0) AS price_norm
    FROM seconds JOIN baselines USING (product_id)
)
