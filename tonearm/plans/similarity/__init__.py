"""Jobs for sessionization and for recording, artist and user similarity graphs."""
