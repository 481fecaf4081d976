WITH $staged_winners
SELECT * FROM ticks UNION ALL SELECT $tick_columns FROM added
