WITH $traded,
windows AS (
    SELECT product_id, trade_id, low_24h, high_24h, count(*) OVER past_day AS window_count,
        min(price) OVER past_day AS window_low, max(price) OVER past_day AS window_high,
        sum(greatest(last_size, 0)) OVER past_day AS window_volume
    FROM traded
    WINDOW past_day AS (PARTITION BY product_id ORDER BY epoch_us(time) RANGE 86399999999 PRECEDING)
)
SELECT * EXCLUDE (low_24h, high_24h),
    coalesce(window_low < low_24h OR window_high > high_24h, false) AS outside_reported
FROM windows
