"""Structured Streaming jobs over file sources.

Listens may be imported years after they were played, so late data is never dropped. There are no watermarks:
expiring state is kept in the store, and rows that arrive after their state has expired go to a separate table.
"""
