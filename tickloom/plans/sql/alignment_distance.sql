WITH $points,
$panel
SELECT product_id,
    count(*) FILTER (matched_time < time) AS past_count,
    count(*) FILTER (matched_time = time) AS exact_count,
    count(*) FILTER (matched_time > time) AS future_count,
    avg(abs(epoch_us(matched_time) - epoch_us(time))) AS mean_distance_us,
    max(abs(epoch_us(matched_time) - epoch_us(time))) AS max_distance_us
FROM panel
GROUP BY product_id
