WITH $period_returns,
paired AS (
    SELECT own.product_id, period, led.change AS x, own.change AS y
    FROM period_returns own JOIN period_returns led USING (width_s, period)
    WHERE width_s = 3600 AND led.product_id = 'BTC-USD' AND own.product_id <> 'BTC-USD'
),
windows AS (
    SELECT p.product_id, p.period, w.x, w.y
    FROM paired p
    JOIN paired w ON p.product_id = w.product_id AND w.period BETWEEN p.period - 23 AND p.period
)
SELECT product_id, make_timestamp(period * 3600000000) AS hour_start, count(*) AS sample_count,
    CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS beta, $pearson AS corr
FROM windows
GROUP BY product_id, period
HAVING count(*) >= 3
