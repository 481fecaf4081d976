SELECT value FROM feed_frames
