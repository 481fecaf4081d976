WITH $rebased_seconds
SELECT product_id, time_s, price, price_earliest, price_norm FROM rebased_seconds
ORDER BY product_id, time_s
