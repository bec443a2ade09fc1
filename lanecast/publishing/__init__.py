"""Publish and validate the ten CSV data products and the dashboard payload."""
