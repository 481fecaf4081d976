SELECT frame_id, connection_id, received_at, value FROM feed_frames
