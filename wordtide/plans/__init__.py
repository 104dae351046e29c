"""Batch jobs that build, extend and read a stored index. Each is safe to interrupt and rerun."""
