WITH $json_frames
SELECT frame_id, value FROM json_frames WHERE type = 'ticker'
