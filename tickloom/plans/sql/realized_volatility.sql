WITH $period_returns,
changes AS (
    SELECT product_id, make_timestamp(period * 60000000)::DATE AS trade_date,
        ln(close / lag(close) OVER (PARTITION BY product_id, trade_date ORDER BY period)) AS change
    FROM closes WHERE width_s = 60
)
SELECT product_id, trade_date, count(change) AS return_count,
    sqrt(sum(change * change)) AS volatility
FROM changes
GROUP BY ALL
