WITH $rebased
SELECT * EXCLUDE (price_norm) FROM rebased
