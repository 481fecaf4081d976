WITH $staged_winners
SELECT $tick_columns FROM winners
