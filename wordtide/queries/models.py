"""Queries that train models on the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.models import (
    attribution,
    dating,
    labels,
    pronunciation,
    related,
    shapes,
    topics,
)
from wordtide.queries.archive import YEAR, Archive
from wordtide.runtime import materialize


def predict_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's series from its text, to impute missing values and flag suspect ones."""
    archive = Archive(spark, data_dir)
    predictions = labels.train_label_model(
        archive.corpus("series"), "series", archive.new_store()
    )
    return predictions.withColumnRenamed("predicted", "predicted_series")


def estimate_air_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each record's year from its text, to impute missing or implausible years."""
    archive = Archive(spark, data_dir)
    return dating.train_dating_model(archive.corpus(YEAR), YEAR, archive.new_store())


def attribute_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each recording without a speaker to the most similar frequent speaker."""
    return attribution.attribute_speakers(
        Archive(spark, data_dir).corpus("speaker"), "speaker"
    )


def trend_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequent words into eight clusters by the shape of their yearly trend."""
    return shapes.cluster_trend_shapes(Archive(spark, data_dir).corpus(YEAR), YEAR)


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and compute each topic's share of the corpus by year."""
    return topics.compute_topic_trends(Archive(spark, data_dir).corpus(YEAR), YEAR)


def related_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build word vectors and return the ten most similar words for each word."""
    vectors = related.build_word_vectors(Archive(spark, data_dir).corpus())
    return related.find_related_words(materialize(vectors))


def word_pronunciation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's pronunciations and following pauses from word and phonetic transcripts."""
    archive = Archive(spark, data_dir)
    phone_texts = archive.texts("phone_transcripts")
    return pronunciation.word_pronunciation_table(archive.texts(), phone_texts)
