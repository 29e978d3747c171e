"""Popularity jobs for the live and historical corpora."""
