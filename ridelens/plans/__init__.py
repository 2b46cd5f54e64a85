"""Queries over a warehouse folder, and the daily jobs that read and write partitions."""
