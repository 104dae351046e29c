"""Streaming jobs that incrementally update stored tables from texts and catalog records."""
