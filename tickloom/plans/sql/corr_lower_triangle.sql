WITH $points,
$matrix
SELECT product_a, product_b, sample_count, corr FROM matrix WHERE product_a > product_b
