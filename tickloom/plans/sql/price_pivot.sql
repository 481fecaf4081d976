SELECT time,
    avg(price) FILTER (product_id = 'BCH-USD') AS bch_usd,
    avg(price) FILTER (product_id = 'BTC-USD') AS btc_usd,
    avg(price) FILTER (product_id = 'ETH-USD') AS eth_usd,
    avg(price) FILTER (product_id = 'LTC-USD') AS ltc_usd,
    avg(price) FILTER (product_id = 'XRP-USD') AS xrp_usd
FROM ticks
WHERE time IS NOT NULL AND product_id IN ('BCH-USD', 'BTC-USD', 'ETH-USD', 'LTC-USD', 'XRP-USD')
GROUP BY time
