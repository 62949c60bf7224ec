"""Structured Streaming jobs over landed files, restartable from a checkpoint."""
