WITH $decoded_frames
SELECT frame_id, time FROM decoded_frames WHERE time IS NOT NULL
