"""Structured Streaming jobs: incremental cleaning, counting and lookups."""
