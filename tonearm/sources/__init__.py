"""Readers and writers for input tables, dumps, databases, published results and scratch space."""
