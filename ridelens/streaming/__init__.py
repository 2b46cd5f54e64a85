"""Structured Streaming jobs that keep the daily outputs current as trips arrive."""
