"""Readers of stored tables and raw files, and partitioned sinks."""
