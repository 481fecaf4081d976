WITH widened AS (
    SELECT *, epoch_us(time) AS micros, width_s * 1000000::BIGINT AS width
    FROM (SELECT *, unnest([10, 60, 3600]) AS width_s FROM ticks WHERE time IS NOT NULL)
),
placed AS (
    SELECT *, (micros % width + width) % width AS rest, (micros - rest) // width AS whole,
        2 * rest > width OR 2 * rest = width AND whole % 2 <> 0 AS rounds_up
    FROM widened
)
SELECT width_s, product_id, make_timestamp((whole + rounds_up::INT) * width) AS rounded_time,
    avg(price) AS price, count(*) AS tick_count
FROM placed
GROUP BY ALL
