SELECT product_id, trade_id, time, max(time) OVER earlier_ids AS latest_before,
    epoch_us(max(time) OVER earlier_ids) - epoch_us(time) AS behind_us
FROM ticks
WINDOW earlier_ids AS (
    PARTITION BY product_id ORDER BY trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY behind_us > 0
