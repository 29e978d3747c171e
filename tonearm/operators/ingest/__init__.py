"""Operators for ingesting raw submissions and maintaining the listen log."""
