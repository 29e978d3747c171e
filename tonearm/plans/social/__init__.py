"""Jobs for feedback, follows, pins, feeds, playlists and donations."""
