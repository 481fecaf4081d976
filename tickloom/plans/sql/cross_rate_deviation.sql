WITH $last_prices
SELECT t.product_id, t.trade_id, b.price / q.price AS implied_price,
    t.price / implied_price AS ratio,
    epoch_us(t.time) - epoch_us(least(b.time, q.time)) AS leg_age_us
FROM traded t
JOIN listed_products USING (product_id)
ASOF JOIN last_prices b ON base_currency || '-USD' = b.product_id AND t.time >= b.time
ASOF JOIN last_prices q ON quote_currency || '-USD' = q.product_id AND t.time >= q.time
WHERE quote_currency <> 'USD'
