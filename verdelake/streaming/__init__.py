"""Structured Streaming jobs: the incremental load and live KPIs over landed requests."""
