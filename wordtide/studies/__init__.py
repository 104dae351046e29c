"""Corpus-wide analyses. Most take a ``Corpus``, so they run on texts or on a stored index."""
