WITH $period_returns,
minute_closes AS (
    SELECT * FROM closes WHERE width_s = 60
),
grid AS (
    SELECT product_id, unnest(generate_series(min(period), max(period))) AS period
    FROM minute_closes GROUP BY product_id
),
changes AS (
    SELECT g.product_id, g.period,
        ln(close / lag(close) OVER (PARTITION BY g.product_id ORDER BY g.period)) AS change
    FROM grid g ASOF JOIN minute_closes c ON g.product_id = c.product_id AND g.period >= c.period
    QUALIFY change IS NOT NULL
),
paired AS (
    SELECT own.product_id, own.period - led.period AS lag_minutes, led.change AS x, own.change AS y
    FROM changes led JOIN changes own ON own.period BETWEEN led.period - 5 AND led.period + 5
    WHERE led.product_id = 'BTC-USD'
),
lags AS (
    SELECT product_id, unnest(range(-5, 6))::INT AS lag_minutes
    FROM (SELECT DISTINCT product_id FROM traded WHERE product_id <> 'BTC-USD')
)
SELECT lags.product_id, lags.lag_minutes, count(x) AS sample_count, $pearson AS corr
FROM lags LEFT JOIN paired USING (product_id, lag_minutes)
GROUP BY lags.product_id, lags.lag_minutes
