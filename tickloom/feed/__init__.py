"""Raw feed frame processing: decoding, subscriptions, order books and feed health."""
