WITH $decoded_frames
SELECT frame_id, $tick_columns FROM valid_frames
