WITH RECURSIVE $last_prices,
rates AS (
    SELECT product_id, base_currency, quote_currency, arg_max(price, time) AS rate
    FROM last_prices JOIN listed_products USING (product_id)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT product_id, quote_currency AS known, base_currency AS reaches, rate FROM rates
    UNION ALL
    SELECT product_id, base_currency, quote_currency, 1 / rate FROM rates
),
routes (currency, hops, via_product, usd_value) USING KEY (currency) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT reaches, min(hops) + 1, min(product_id), arg_min(usd_value * rate, product_id)
    FROM routes JOIN links ON currency = known
    WHERE reaches NOT IN (SELECT currency FROM recurring.routes)
    GROUP BY reaches
)
SELECT *
FROM (SELECT DISTINCT unnest([base_currency, quote_currency]) AS currency FROM listed_products)
LEFT JOIN routes USING (currency)
