"""Jobs for recommendations, generated playlists, fresh releases and radio."""
