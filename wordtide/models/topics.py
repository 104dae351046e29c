"""Latent Dirichlet allocation (LDA) topic model, and topic shares of the corpus over time.

The model is fitted with batch variational inference (Blei et al., 2003). Spark ML's default
optimizer draws a random sample on every iteration, even at a subsampling rate of 1; here every
iteration aggregates over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_prepend,
    col,
    collect_list,
    get,
    length,
    lit,
    nullifzero,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wordtide.functions.expressions import isin_bulk, collection_literal, total
from wordtide.functions.tokens import starts_with_letter
from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import lookup
from wordtide.operators.matrices import collect_sum, matrix_to_list_array
from wordtide.operators.ranking import add_row_numbers
from wordtide.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Document frequency bounds: words that are too rare or too common do not distinguish topics.
MIN_TEXTS = 3
MAX_TEXT_SHARE = 0.05

_UPDATES_PER_TEXT = 10
# Sized so that a block's expected counts stay in the CPU cache across all updates.
_ENTRIES_PER_BLOCK = 4096
_ENTRY_BYTES = 24
_TOP_WORDS_PER_TOPIC = 8
_SEED = 1


def compute_topic_trends(
    corpus: Corpus,
    by: str,
    topics: int = 16,
    steps: int = 15,
    min_texts: int = MIN_TEXTS,
    max_text_share: float = MAX_TEXT_SHARE,
) -> DataFrame:
    """Fit an LDA model and return ``(topic_id, top_words, <by>, texts, share)``.

    Every word that passes the filters is a feature, so the vocabulary size bounds the size of the
    broadcast model. ``share`` is the topic's fraction of a group's in-vocabulary tokens, and sums
    to 1 per group. ``texts`` counts the group's documents in which the topic is dominant.
    Documents with no in-vocabulary words are counted under a null topic.
    """
    num_docs = corpus.documents("nwords").where(col("nwords") > 0).count()
    word_counts = corpus.word_uses(texts=True).where(starts_with_letter(col("word")))
    vocab = word_counts.where(
        col("texts").between(min_texts, max_text_share * num_docs)
    )
    indexed_vocab = add_row_numbers(vocab.select("word"), ["word"], "number")
    features = indexed_vocab.select(
        (col("number") - 1).alias("feature"), col("word").alias("w1")
    )
    bags = (
        lookup(corpus.counts([1], corpus.key, by), features, "w1")
        .groupBy(corpus.key, by)
        .agg(
            F.sum("uses").alias("words"),
            collect_list(struct("feature", "uses")).alias("bag"),
        )
        .drop(corpus.key)
    )
    bags = materialize(
        bags.mapInArrow(
            _serialize_bags, f"{bags.drop('bag').schema.toDDL()}, bag binary"
        )
    )

    word_topic_counts = np.random.default_rng(_SEED).gamma(
        100, 0.01, (features.count(), topics)
    )
    num_entries = bags.agg(total(length("bag"))).first()[0] // _ENTRY_BYTES
    broadcast = bags.sparkSession.sparkContext.broadcast
    for _ in range(steps if len(word_topic_counts) else 0):
        weights = broadcast(_compute_word_weights(word_topic_counts))
        e_step = partial(_compute_expected_counts, weights)
        word_topic_counts = collect_sum(
            bags.select("bag"), e_step, _entries, num_entries
        ).reshape(word_topic_counts.shape)
        weights.destroy()

    totals = _aggregate_topic_totals(
        _with_topic_mixtures(bags, broadcast(_compute_word_weights(word_topic_counts))),
        corpus.lengths(by),
        by,
    )
    topic_name = get(
        collection_literal(
            _build_topic_names(word_topic_counts, features), "array<string>"
        ),
        col("topic_id") - 1,
    )
    return totals.select(
        "topic_id", topic_name.alias("top_words"), by, "texts", "share"
    )


def _with_topic_mixtures(bags: DataFrame, weights: Broadcast[np.ndarray]) -> DataFrame:
    def infer_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_topic_counts = _infer_topic_mixtures(
                weights.value, _entries(batch["bag"])
            )[0].astype(float)
            mixtures = matrix_to_list_array(
                doc_topic_counts / doc_topic_counts.sum(axis=1, keepdims=True)
            )
            yield batch.drop_columns("bag").append_column("mixture", mixtures)

    return bags.mapInArrow(
        infer_mixtures, f"{bags.drop('bag').schema.toDDL()}, mixture array<double>"
    )


def _aggregate_topic_totals(
    mixtures: DataFrame, group_sizes: DataFrame, by: str
) -> DataFrame:
    """Aggregate document counts and word shares by topic and group.

    All documents are first counted under placeholder topic 0. Each document with a mixture then
    subtracts 1 from topic 0 and adds 1 to its dominant topic.
    """
    dominant_topic = array_position("mixture", array_max("mixture")).alias("strongest")
    exploded_mixture = posexplode(array_prepend("mixture", 0.0)).alias("topic", "part")
    topic = col("topic")
    doc_count_delta = (
        when(topic == 0, -1).when(topic == col("strongest"), 1).otherwise(0)
    )
    contributions = mixtures.select(
        by, "words", dominant_topic, exploded_mixture
    ).select(
        topic,
        by,
        doc_count_delta.alias("texts"),
        (col("part") * col("words")).alias("words"),
    )
    group_word_total = F.sum(F.sum("words")).over(Window.partitionBy(by))
    totals = (
        contributions.union(group_sizes.select(lit(0), by, "texts", lit(0.0)))
        .groupBy(topic, by)
        .agg(
            F.sum("texts").alias("texts"),
            zeroifnull(try_divide(F.sum("words"), group_word_total)).alias("share"),
        )
    )
    filtered_totals = totals.where((topic > 0) | (col("texts") > 0))
    return filtered_totals.withColumn("topic_id", nullifzero(topic))


def _build_topic_names(uses: np.ndarray, features: DataFrame) -> list[str]:
    top_features = np.argsort(-uses, axis=0, kind="stable")[:_TOP_WORDS_PER_TOPIC].T
    word_by_feature = dict(
        features.where(isin_bulk("feature", top_features.ravel().tolist())).collect()
    )
    return [
        " ".join(word_by_feature[feature] for feature in topic)
        for topic in top_features
    ]


def _serialize_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each bag of words for :func:`_entries`, so each iteration only copies bytes."""
    for batch in filter(len, batches):
        bags = batch["bag"]
        is_doc_start = np.diff(bags.value_parent_indices().to_numpy(), prepend=-1)
        fields = (field.to_numpy() for field in bags.flatten().flatten())
        entries = np.column_stack([is_doc_start, *fields]).astype("<i8")
        serialized = [
            doc_entries.tobytes()
            for doc_entries in np.split(entries, np.flatnonzero(is_doc_start)[1:])
        ]
        yield batch.drop_columns("bag").append_column("bag", pa.array(serialized))


def _entries(bags: pa.BinaryArray) -> np.ndarray:
    """Deserialize bags into one ``(is_doc_start, feature, uses)`` row per document and word."""
    return np.frombuffer(b"".join(bags.to_pylist()), "<i8").reshape(-1, 3)


def _infer_topic_mixtures(
    weights: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected topic counts per document and per entry."""
    doc_starts = np.flatnonzero(entries[:, 0])
    block_offsets = doc_starts[
        np.flatnonzero(np.diff(doc_starts // _ENTRIES_PER_BLOCK)) + 1
    ]
    doc_topic_counts, entry_topic_counts = zip(
        *(_infer_block(weights, block) for block in np.split(entries, block_offsets))
    )
    return np.concatenate(doc_topic_counts), np.concatenate(entry_topic_counts)


def _infer_block(
    weights: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_doc_start, features, word_counts = entries.T
    doc_starts = np.flatnonzero(is_doc_start)
    num_topics = weights.shape[1]
    entries_per_doc = np.diff(doc_starts, append=len(entries))
    entry_weights = weights[features]
    doc_topic_counts = np.ones((len(doc_starts), num_topics), weights.dtype)
    for _ in range(_UPDATES_PER_TEXT):
        entry_topic_counts = np.repeat(
            _exp_digamma(doc_topic_counts + 1 / num_topics), entries_per_doc, axis=0
        )
        entry_topic_counts *= entry_weights
        entry_topic_counts *= (
            word_counts / np.einsum("ij->i", entry_topic_counts)
        ).astype(weights.dtype)[:, None]
        doc_topic_counts = np.add.reduceat(entry_topic_counts, doc_starts)
    return doc_topic_counts, entry_topic_counts


def _compute_expected_counts(
    model: Broadcast[np.ndarray], entries: np.ndarray
) -> np.ndarray:
    weights = model.value
    features = entries[:, 1].copy()
    entry_topic_counts = _infer_topic_mixtures(weights, entries)[1]
    return np.column_stack(
        [
            np.bincount(features, topic_counts, len(weights))
            for topic_counts in entry_topic_counts.T
        ]
    )


def _compute_word_weights(uses: np.ndarray) -> np.ndarray:
    smoothed = uses + 1 / uses.shape[1]
    weights = _exp_digamma(smoothed) / _exp_digamma(np.maximum(smoothed.sum(axis=0), 1))
    return np.maximum(weights, 1e-30).astype(np.float32)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(values))`` to a relative error of 2e-4.

    Applies two steps of the digamma recurrence, then the asymptotic expansion.
    """
    shifted = values + 1.5
    asymptote = shifted + 1 / (24 * shifted) - 37 / (5760 * shifted**3)
    return asymptote * np.exp(-1 / values - 1 / (values + 1))
