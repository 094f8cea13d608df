"""Monitoring reports on the load log and delivered batches."""
