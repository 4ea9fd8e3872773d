"""Structured Streaming jobs over the same warehouse as the batch jobs."""
