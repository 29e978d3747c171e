"""Jobs for search and for matching track texts to the catalog and streaming services."""
