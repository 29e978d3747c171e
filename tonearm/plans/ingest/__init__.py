"""Jobs that ingest submissions and maintain the listen log."""
