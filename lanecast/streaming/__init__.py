"""Incremental processing of new items and order updates, in batch or streaming mode."""
