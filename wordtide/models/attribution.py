"""Speaker attribution from the rates of the most frequent words (Burrows's Delta, 2002)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    grouping,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wordtide.functions.expressions import create_local_df
from wordtide.operators.corpus import Corpus
from wordtide.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# A candidate speaker needs at least MIN_TEXTS texts and at least 1 / MIN_TEXT_SHARE_DENOMINATOR of
# all texts. The second threshold also bounds the number of candidates.
MIN_TEXTS = 5
MIN_TEXT_SHARE_DENOMINATOR = 1000

_RESULT_SCHEMA = "filename string, speaker string, distance double"


def attribute_speakers(
    corpus: Corpus, speaker_col: str, num_features: int = 100
) -> DataFrame:
    """Return ``(filename, speaker, distance)``: the nearest candidate for each unattributed text.

    The distance is the mean absolute difference of standardized rates over the ``num_features``
    most frequent words. Distances are compared to nine decimals, and ties go to the name that
    sorts first.
    """
    spark = corpus.records.sparkSession
    corpus = corpus.where("nwords", lambda nwords: nwords > 0)
    speaker_totals = materialize(corpus.lengths(speaker_col))
    [(total_texts,)] = speaker_totals.agg(F.sum("texts")).collect()
    is_candidate = (col("texts") >= MIN_TEXTS) & (
        col("texts") * MIN_TEXT_SHARE_DENOMINATOR >= lit(total_texts)
    )
    candidates = (
        speaker_totals.dropna(subset=speaker_col)
        .where(is_candidate)
        .select(speaker_col, "texts")
    )
    candidate_counts = dict(sorted(candidates.collect()))
    if not candidate_counts:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    top_word_rows = corpus.word_uses().orderBy(desc("uses"), "word").take(num_features)
    words = [row.word for row in top_word_rows]
    scales, profiles = _fit_speaker_profiles(
        _compute_word_rates(corpus, words, speaker_col),
        speaker_col,
        candidate_counts,
        total_texts,
        len(words),
    )
    broadcast_model = spark.sparkContext.broadcast(
        (pa.array(candidate_counts.keys()), scales, profiles * scales)
    )

    def attribute_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, distances = _find_nearest_speakers(
                batch["rates"], *broadcast_model.value
            )
            columns = [batch["filename"], names, distances]
            yield pa.record_batch(columns, names=["filename", "speaker", "distance"])

    unattributed = corpus.where(speaker_col, lambda name: name.isNull())
    vectors = _compute_word_rates(unattributed, words, "filename").groupBy("filename")
    vectors = vectors.agg(collect_list(struct("feature", "rate")).alias("rates"))
    document_vectors = unattributed.documents("filename").join(
        vectors, "filename", "left"
    )
    return document_vectors.mapInArrow(attribute_batches, _RESULT_SCHEMA)


def _compute_word_rates(corpus: Corpus, words: list[str], field: str) -> DataFrame:
    """Return ``(<field>, feature, rate)`` per text and word, omitting zero rates."""
    features = create_local_df(
        corpus.records.sparkSession, enumerate(words), "feature int, w1 string"
    )
    counts = corpus.counts([1], field, "nwords").join(broadcast(features), "w1")
    return counts.select(field, "feature", (col("uses") / col("nwords")).alias("rate"))


def _fit_speaker_profiles(
    rates: DataFrame,
    speaker_col: str,
    candidate_counts: dict[str, int],
    total_texts: int,
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's inverse standard deviation (0 if constant) and per-candidate means."""
    nonzero_share = count("*") / total_texts
    variance = (
        nonzero_share * var_pop("rate")
        + nonzero_share * (1 - nonzero_share) * avg("rate") ** 2
    )
    has_variance = (count("*") < total_texts) | (F.min("rate") < F.max("rate"))
    candidate_ids = create_local_df(
        rates.sparkSession, enumerate(candidate_counts), "candidate int, name string"
    )
    summaries = (
        rates.join(broadcast(candidate_ids), col(speaker_col) == col("name"), "left")
        .groupingSets([["feature"], ["feature", "candidate"]], "feature", "candidate")
        .agg(
            (grouping("candidate") == 1).alias("of_all_texts"),
            zeroifnull(when(has_variance, try_divide(lit(1), sqrt(variance)))).alias(
                "scale"
            ),
            F.sum("rate").alias("rate_sum"),
        )
    )
    scales = np.zeros(num_features)
    rate_sums = np.zeros((len(candidate_counts), num_features))
    for summary in summaries.collect():
        if summary.of_all_texts:
            scales[summary.feature] = summary.scale
        elif summary.candidate is not None:
            rate_sums[summary.candidate, summary.feature] = summary.rate_sum
    return scales, rate_sums / np.array([*candidate_counts.values()])[:, None]


def _find_nearest_speakers(
    sparse_rates: pa.ListArray,
    names: pa.Array,
    scales: np.ndarray,
    profiles: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    entries = sparse_rates.flatten()
    row_indices = sparse_rates.value_parent_indices().to_numpy()
    values = np.zeros((len(sparse_rates), len(scales)))
    values[row_indices, entries.field("feature").to_numpy()] = entries.field(
        "rate"
    ).to_numpy()
    values *= scales
    distances = np.array(
        [np.abs(values - profile).mean(axis=1) for profile in profiles]
    )
    nearest = distances.round(9).argmin(axis=0)
    return names.take(nearest), distances[nearest, np.arange(len(values))]
