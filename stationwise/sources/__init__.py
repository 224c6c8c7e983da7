"""Readers of stored tables and landed text lines, and the sinks jobs write to."""
