WITH $staged_winners
SELECT batch_id, $tick_columns FROM added
