"""Recording, artist and user similarity."""
