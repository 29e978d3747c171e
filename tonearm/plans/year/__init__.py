"""Jobs for the year in review."""
