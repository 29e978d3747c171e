"""Text search and record linkage from free text to the catalog and streaming services."""
