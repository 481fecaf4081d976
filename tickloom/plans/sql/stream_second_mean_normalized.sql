WITH $rebased_seconds
SELECT product_id, time_s, tick_count, price, price_norm FROM rebased_seconds
