-- The mean price of each product and exact time.
points AS (
    SELECT product_id, time, avg(price) AS price FROM ticks
    WHERE time IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
