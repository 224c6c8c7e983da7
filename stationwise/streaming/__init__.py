"""Structured Streaming jobs over landed reading files, with checkpointed state."""
