"""File format readers and writers, and the storage layout of an index."""
