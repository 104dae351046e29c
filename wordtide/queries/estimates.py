"""Fast approximate queries on the archive that do not require an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.sketches import sketched_phrase_counts, store_phrase_sketch
from wordtide.queries.archive import YEAR, Archive
from wordtide.studies import estimates


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct n-gram count for each length, per load and for the whole corpus."""
    documents = Archive(spark, data_dir).documents("load_no")
    return estimates.approx_distinct_ngrams(documents, "load_no")


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-grams that account for at least 1 in 2,000 occurrences among those of equal length."""
    return estimates.approx_frequent_ngrams(Archive(spark, data_dir).documents())


def approx_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a fixed-size sketch, then estimate the saved search phrases' counts from it alone."""
    archive = Archive(spark, data_dir)
    store = archive.new_store()
    store_phrase_sketch(store, archive.documents())
    return sketched_phrase_counts(store.reopen(), archive.table("saved_searches"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of document length for each feed."""
    return estimates.approx_length_quantiles(
        Archive(spark, data_dir).documents("feed"), "feed"
    )


def sampled_word_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly trend of "test" from a 10% sample of the documents."""
    archive = Archive(spark, data_dir)
    texts = archive.table("transcripts")
    return estimates.estimate_word_trend(texts, archive.records(YEAR), "test", YEAR)
