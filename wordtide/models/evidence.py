"""A sparse naive Bayes model, shared by the jobs that predict a catalog field from words.

Only words strongly associated with a label are kept, as a table of ``(model, word, label,
weight)``. The model therefore scales to any number of labels, and scoring is a join. Documents are
split into cross-validation folds: model *k* is trained on every fold except *k*, and the
``ALL_FOLDS`` model on all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import lookup
from wordtide.runtime import materialize
from wordtide.studies.words import SIGNIFICANCE_THRESHOLD, log_likelihood

NUM_FOLDS = 5
ALL_FOLDS = NUM_FOLDS

# In a large corpus every difference is significant, so also require a minimum effect size.
MIN_ODDS_RATIO = 1.5

# Weights are stored as integer millionths so that scores do not depend on summation order.
WEIGHT_UNIT = 1e-6


def select_fold_model(label: Column) -> Column:
    """Return the ID of a document's out-of-fold model, or ``ALL_FOLDS`` if it is unlabelled."""
    fold = pmod(xxhash64("filename"), lit(NUM_FOLDS)).cast("int")
    return when(label.isNull(), ALL_FOLDS).otherwise(fold)


def count_texts_by_word_and_label(
    corpus: Corpus, field: str, label: Column
) -> DataFrame:
    """Count the labelled documents that contain each word, as ``(fold, word, label, texts)``."""
    labelled = corpus.counts([1], "filename", field).where(label.isNotNull())
    return labelled.groupBy(
        select_fold_model(label).alias("fold"),
        col("w1").alias("word"),
        label.alias("label"),
    ).agg(count("*").alias("texts"))


def learn_weights(text_counts: DataFrame, labels_per_text: int = 1) -> DataFrame:
    """Weight each word by its smoothed log odds ratio for a label, for all models at once.

    If every text was counted under several labels, ``labels_per_text`` rescales the totals that a
    label is compared with so that each text counts only once.
    """
    texts, fold = col("texts"), col("fold")
    counts_per_model = [
        F.sum(when(fold != model_id, texts)) for model_id in range(ALL_FOLDS + 1)
    ]
    word_label_counts = materialize(
        text_counts.groupBy("word", "label").agg(
            array(*counts_per_model).alias("texts")
        )
    )

    def compute_totals(output_col: str, *keys: str) -> DataFrame:
        sums = [F.sum(texts[model_id]) for model_id in range(ALL_FOLDS + 1)]
        return materialize(
            word_label_counts.groupBy(*keys).agg(array(*sums).alias(output_col))
        )

    repeated_pairs = word_label_counts.where(texts[ALL_FOLDS] > 1)
    joined = lookup(repeated_pairs, compute_totals("word_texts", "word"), "word")
    joined = lookup(joined, compute_totals("label_size", "label"), "label")
    zipped_counts = arrays_zip("texts", "word_texts", "label_size", "size")
    exploded = (
        joined.withColumn("size", compute_totals("size").scalar())
        .select("word", "label", posexplode(zipped_counts).alias("model", "counts"))
        .select("model", "word", "label", "counts.*")
    )

    label_size = col("label_size")
    other_texts = col("word_texts") / labels_per_text - texts
    other_size = col("size") / labels_per_text - label_size
    base_rate = col("word_texts") / col("size")
    odds_ratio = (
        (texts + 1)
        / (label_size * base_rate + 1)
        * (other_size * base_rate + 1)
        / (other_texts + 1)
    )
    is_significant = (
        log_likelihood(texts, other_texts, label_size, other_size)
        >= SIGNIFICANCE_THRESHOLD
    )
    return exploded.where(
        (texts > 1) & (odds_ratio >= MIN_ODDS_RATIO) & is_significant
    ).select(
        "model", "word", "label", floor(log(odds_ratio) / WEIGHT_UNIT).alias("weight")
    )


def score_labels(
    corpus: Corpus, weights: DataFrame, model_id: Column, *fields: str
) -> DataFrame:
    """Return ``(filename, label, score)`` for labels with a weight for any word in the document."""
    words = corpus.counts([1], "filename", *fields).select(
        "filename", model_id.alias("model"), col("w1").alias("word")
    )
    grouped_weights = lookup(words, weights, ["model", "word"]).groupBy(
        "filename", "label"
    )
    return grouped_weights.agg(F.sum("weight").alias("score"))
