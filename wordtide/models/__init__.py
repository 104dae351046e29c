"""Models trained on a corpus to impute missing catalog metadata and expand search queries."""
