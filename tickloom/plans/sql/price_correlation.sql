WITH $points,
$matrix
SELECT * FROM matrix
