"""Jobs that derive dimensions, canonical tables and documents from the catalog."""
