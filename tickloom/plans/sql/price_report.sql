WITH $points,
$matrix
SELECT product_a, product_b,
    dense_rank() OVER (ORDER BY product_a)::INT - 1 AS row_index,
    dense_rank() OVER (ORDER BY product_b)::INT - 1 AS column_index,
    corr
FROM matrix
QUALIFY row_index > column_index
