"""Word and phrase frequencies of large text collections over time, on Apache Spark."""

__version__ = "0.1.0"
