"""Readers: stored tables, topic archives, logs, change messages and files."""
