SELECT product_id, lag(trade_id) OVER by_id + 1 AS gap_start, trade_id - 1 AS gap_end,
    trade_id - lag(trade_id) OVER by_id - 1 AS missing_count,
    lag(time) OVER by_id AS time_before, time AS time_after
FROM ticks
WINDOW by_id AS (PARTITION BY product_id ORDER BY trade_id)
QUALIFY missing_count > 0
