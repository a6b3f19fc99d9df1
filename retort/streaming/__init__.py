"""Structured Streaming jobs: ingest, alarms and online soft sensors over plant readings."""
