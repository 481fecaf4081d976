WITH $decoded_frames
SELECT $tick_columns FROM ingested
