"""Word vectors built from bigrams, and related-word search for query expansion."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    log,
    lower,
    pmod,
    signum,
    struct,
    xxhash64,
)

from wordtide.functions.tokens import starts_with_letter
from wordtide.operators.corpus import Corpus
from wordtide.operators.matrices import (
    matrix_to_list_array,
    sum_matrices,
    normalize_rows,
)
from wordtide.operators.neighbours import TARGET_RECALL, find_calibrated_neighbours
from wordtide.runtime import materialize, register_pickle_by_value
from wordtide.studies.phrases import count_word_pairs

register_pickle_by_value(__name__)

# Contexts are hashed into this many features before dimensionality reduction.
HASHED_FEATURES = 512

_log = logging.getLogger(__name__)


def build_word_vectors(corpus: Corpus, dimensions: int = 64) -> DataFrame:
    """Return ``(word, uses, vector)`` for every word; similar usage gives similar unit vectors.

    Each word is represented by its positive pointwise mutual information (PPMI) with the preceding
    and following words, projected onto the top eigenvectors (Levy and Goldberg, 2014). Feature
    hashing keeps the matrix to decompose at a fixed size. Numbers and punctuation are excluded, and
    a word with no adjacent words gets a zero vector.
    """
    profiles = materialize(_build_hashed_profiles(corpus))
    cells = sum_matrices(
        profiles.select("profile"), _compute_weighted_directions, _to_dense_matrix
    ).toArrow()
    gram_matrix = np.zeros(HASHED_FEATURES**2)
    gram_matrix[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    _, eigenvectors = np.linalg.eigh(
        gram_matrix.reshape(HASHED_FEATURES, HASHED_FEATURES)
    )
    basis = eigenvectors[:, -dimensions:]

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = matrix_to_list_array(
                normalize_rows(_to_dense_matrix(batch["profile"]) @ basis)
            )
            yield batch.select(["word", "uses"]).append_column("vector", vectors)

    return profiles.mapInArrow(
        project_batches, "word string, uses bigint, vector array<double>"
    )


def find_related_words(
    vectors: DataFrame,
    limit: int = 10,
    min_uses: int = 10,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each word's nearest cosine neighbours as ``(word, place, related_word, similarity)``.

    Only words with at least ``min_uses`` uses are suggested, since rarer ones add little to a
    query. Case variants are deduplicated to the most frequent one, as a collation can match the
    others. The search measures and logs its recall, and widens until it reaches ``target_recall``;
    a target of 1 gives exact results. ``vectors`` is read several times.
    """
    queries = vectors.withColumnRenamed("word", "name")
    case_variants = queries.where(col("uses") >= min_uses).groupBy(lower("name"))
    candidates = case_variants.agg(
        F.max(struct("uses", "name", "vector")).alias("usual")
    )
    result = find_calibrated_neighbours(
        queries, materialize(candidates.select("usual.*")), limit, target_recall
    )
    _log.info(
        "Probing %d of %d cells at recall %.3f",
        result.probes,
        result.cells,
        result.recall,
    )
    return result.neighbours.toDF("word", "place", "related_word", "similarity")


def _build_hashed_profiles(corpus: Corpus) -> DataFrame:
    """Return ``(word, uses, profile)``, with at most one entry for each hashed feature."""

    def build_entry(word_col: str, context_col: str) -> Column:
        context_hash = xxhash64(context_col, lit(context_col))
        return struct(
            col(word_col).alias("word"),
            pmod(context_hash, lit(HASHED_FEATURES)).alias("feature"),
            (signum(context_hash) * col("information")).alias("value"),
        )

    # PMI overestimates the association of pairs seen only once or twice, so discount them.
    observed = col("uses")
    expected = col("first_uses") / col("all_uses") * col("second_uses")
    profiles = (
        count_word_pairs(corpus, min_uses=1)
        .withColumn(
            "information", log(observed / expected) * (observed / (observed + 2)) ** 2
        )
        .where(col("information") > 0)
        .select(
            inline(array(build_entry("word1", "word2"), build_entry("word2", "word1")))
        )
        .groupBy("word", "feature")
        .agg(F.sum("value").alias("value"))
        .groupBy("word")
        .agg(collect_list(struct("feature", "value")).alias("profile"))
    )
    words = corpus.word_uses().where(starts_with_letter(col("word")))
    return words.join(profiles, "word", "left")


def _to_dense_matrix(profiles: pa.ListArray) -> np.ndarray:
    features, values = (field.to_numpy() for field in profiles.flatten().flatten())
    matrix = np.zeros((len(profiles), HASHED_FEATURES))
    matrix[profiles.value_parent_indices().to_numpy(), features] = values
    return matrix


def _compute_weighted_directions(profiles: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of unit profiles, weighted by norm to favour well-attested words."""
    return normalize_rows(profiles).T @ profiles
