"""Readers and writers for input tables, CSV files, change feeds and incrementally updated tables."""
