SELECT lag(time) OVER (ORDER BY time) AS last_seen, time AS resumed_at,
    epoch_us(resumed_at) - epoch_us(last_seen) AS silence_us
FROM ticks WHERE time IS NOT NULL
QUALIFY silence_us > 600000000
