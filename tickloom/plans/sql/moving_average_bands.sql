WITH $rebased_seconds
SELECT product_id, time_s, price, count(*) OVER recent AS point_count,
    avg(price) OVER recent AS moving_mean,
    avg(price) OVER recent - 2 * stddev_pop(price) OVER recent AS lower_band,
    avg(price) OVER recent + 2 * stddev_pop(price) OVER recent AS upper_band
FROM seconds WHERE price IS NOT NULL
WINDOW recent AS (PARTITION BY product_id ORDER BY time_s RANGE INTERVAL 899 SECOND PRECEDING)
