WITH $rebased_seconds
SELECT product_id AS series, time_s AS x, price_norm AS y FROM rebased_seconds
WHERE price_norm IS NOT NULL
ORDER BY series, x
