WITH $decoded_frames,
points AS (
    SELECT product_id, time, avg(price) AS price FROM ingested
    WHERE time IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
$matrix
SELECT * FROM matrix WHERE product_a > product_b
