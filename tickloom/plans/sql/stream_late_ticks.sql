SELECT batch_id, product_id, trade_id, time, max(time) OVER earlier_batches AS high_mark,
    epoch_us(max(time) OVER earlier_batches) - epoch_us(time) AS behind_us
FROM staged_ticks
WINDOW earlier_batches AS (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_us > 600000000
