"""Feedback, follows, pins, feeds, playlists and donations, derived in batch from the request log."""
