WITH $traded,
closes AS (
    SELECT product_id, date_trunc('minute', time) AS minute,
        last(price ORDER BY time, trade_id) AS close
    FROM traded GROUP BY ALL
),
positions AS (
    SELECT *, coalesce(close / lag(close) OVER series, 1) AS ratio,
        row_number() OVER series >= 20 AND avg(close) OVER (series ROWS 4 PRECEDING)
            > 1.000000001 * avg(close) OVER (series ROWS 19 PRECEDING) AS holds
    FROM closes
    WINDOW series AS (PARTITION BY product_id ORDER BY minute)
),
steps AS (
    SELECT *, lag(holds, 1, false) OVER (PARTITION BY product_id ORDER BY minute) AS held
    FROM positions
)
SELECT product_id, minute::DATE AS trade_date, count(*) AS close_count,
    count(*) FILTER (holds <> held) AS switch_count,
    product(if(held, ratio, 1) * if(holds <> held, 0.999, 1)) AS strategy_growth,
    product(ratio) AS hold_growth
FROM steps
GROUP BY ALL
