"""Structured Streaming jobs: the extract and the change feed read as streams."""
