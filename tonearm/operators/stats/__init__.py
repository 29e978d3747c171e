"""Per-user and sitewide listening statistics over named time ranges."""
