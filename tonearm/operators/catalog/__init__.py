"""Music catalog operators: dimensions, canonical releases, nested documents and artwork."""
