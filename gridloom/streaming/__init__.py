"""Streaming ingestion. Every stream recovers from restarts without losing or duplicating rows."""
