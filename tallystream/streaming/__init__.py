"""Structured Streaming: sinks, runners, live tables and the changelog upsert table."""
