"""Tests for LLM corpus preparation."""
