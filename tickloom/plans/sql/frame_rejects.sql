WITH $decoded_frames
SELECT frame_id, reason, value FROM decoded_frames WHERE reason IS NOT NULL
