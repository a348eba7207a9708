"""Structured Streaming jobs: log to price table, and monitors over the log."""
