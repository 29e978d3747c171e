"""Jobs that import and export dumps."""
