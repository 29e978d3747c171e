"""Jobs for tag datasets."""
