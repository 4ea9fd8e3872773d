"""Batch jobs that connect sources to operators and keep the stored tables up to date."""
