WITH $points,
$panel
SELECT * FROM panel
