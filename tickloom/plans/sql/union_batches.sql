SELECT * FROM ticks UNION ALL BY NAME SELECT * FROM staged_ticks
