"""Ingest raw files as they arrive, using Structured Streaming.

Each entry point starts streaming queries and returns them. By default the queries process all
available files and stop; with `Pace(interval=...)` they keep running. Sales can arrive months
late or be redelivered at any time, so no watermarks are used and deduplication relies on the
stored tables instead of streaming state.
"""
