$traded,
-- Log returns between the closes of adjacent periods.
closes AS (
    SELECT width_s, product_id, floor(epoch_us(time) / 1e6 / width_s)::BIGINT AS period,
        last(price ORDER BY time, trade_id) AS close
    FROM (SELECT *, unnest([60, 900, 3600]) AS width_s FROM traded)
    GROUP BY ALL
),
period_returns AS (
    SELECT c.width_s, c.product_id, c.period, ln(c.close / p.close) AS change
    FROM closes c
    JOIN closes p ON (c.width_s, c.product_id, c.period - 1) = (p.width_s, p.product_id, p.period)
)
