"""Tonearm: Spark jobs for a music service's listening analytics."""
