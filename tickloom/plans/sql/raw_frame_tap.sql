WITH $json_frames
SELECT value FROM json_frames WHERE type = 'ticker'
