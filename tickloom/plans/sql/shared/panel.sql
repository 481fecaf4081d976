-- Every product of `points` at its nearest price to each time of the smallest product.
cells AS (
    SELECT time, unnest((SELECT list(DISTINCT product_id) FROM points)) AS product_id
    FROM points WHERE product_id = (SELECT min(product_id) FROM points)
),
neighbours AS (
    SELECT c.time, c.product_id, earlier, later,
        later.time IS NULL OR epoch_us(c.time) - epoch_us(earlier.time)
            <= epoch_us(later.time) - epoch_us(c.time) AS takes_earlier
    FROM cells c
    ASOF LEFT JOIN points earlier ON c.product_id = earlier.product_id AND c.time >= earlier.time
    ASOF LEFT JOIN points later ON c.product_id = later.product_id AND c.time < later.time
),
panel AS (
    SELECT time, product_id,
        CASE WHEN takes_earlier THEN earlier.time ELSE later.time END AS matched_time,
        CASE WHEN takes_earlier THEN earlier.price ELSE later.price END AS price
    FROM neighbours
)
