"""Recommendations: the factor model, generated playlists, fresh releases and radio."""
