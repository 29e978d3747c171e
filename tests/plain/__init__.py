"""Row-by-row Python reference implementations, used to verify jobs that cannot be expressed in SQL."""
