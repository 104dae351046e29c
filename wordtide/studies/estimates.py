"""Low-cost approximations with known error, for sizing and previewing a corpus before indexing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide.functions.expressions import per_million, total
from wordtide.functions.tokens import count_phrase, tokenize
from wordtide.operators.documents import latest_texts
from wordtide.operators.lookup import lookup
from wordtide.operators.matrices import sum_matrices
from wordtide.operators.ngrams import (
    NGRAM_LEVELS,
    gram,
    locally_frequent_ngrams,
    token_windows,
    word_columns,
)
from wordtide.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
MERGE_FAN_IN = 256

# With these dimensions, the count-min sketch overestimates by more than 0.01 percent of the total
# n-gram count for at most one phrase in 280: (10,000 / width) ** depth.
SKETCH_BITS = 16
SKETCH_WIDTH = 2**SKETCH_BITS
SKETCH_DEPTH = 3

QUANTILE_ACCURACY = 1000


def approx_distinct_ngrams(
    documents: DataFrame, by: str, levels: Sequence[int] = NGRAM_LEVELS
) -> DataFrame:
    """Estimate distinct n-grams of each length per non-null ``by``; null marks the grand total."""
    level_aggs = [
        struct(
            lit(n).alias("n"),
            count(f"hash{n}").alias("runs"),
            hll_sketch_agg(f"hash{n}", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        for n in levels
    ]
    windows = token_windows(
        documents.select(by, _hash_tokens(col("tokens"))), max(levels)
    )
    merge_bucket = (spark_partition_id() % MERGE_FAN_IN).alias("part")
    return (
        windows.select(
            by, merge_bucket, *(_hash_ngram(n).alias(f"hash{n}") for n in levels)
        )
        .groupBy(by, "part")
        .agg(array(*level_aggs).alias("summaries"))
        .select(by, inline("summaries"))
        .where(col("runs") > 0)
        .groupingSets([["n", by], ["n"]], "n", by)
        .agg(
            F.sum("runs").alias("runs"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_grams"),
        )
    )


def approx_frequent_ngrams(
    documents: DataFrame,
    min_support: float = 1 / 2000,
    levels: Sequence[int] = NGRAM_LEVELS,
) -> DataFrame:
    """Find the heavy hitters that make up at least ``min_support`` of the n-grams of their length.

    Only n-grams that are frequent within their own batch are shuffled. ``uses`` therefore
    undercounts by at most ``min_support / 4`` of the total, and never overcounts.
    """
    max_error = min_support / 4
    estimates = materialize(
        locally_frequent_ngrams(documents, levels, max_error)
        .groupBy("n", gram(max(levels)).alias("gram"))
        .agg(F.sum("uses").alias("uses"))
    )
    level_totals = estimates.groupBy("n").agg(F.sum("uses").alias("runs"))
    candidates = estimates.where(col("gram") != "").join(broadcast(level_totals), "n")
    return candidates.where(col("uses") >= (min_support - max_error) * col("runs"))


def phrase_sketch(documents: DataFrame, max_n: int = max(NGRAM_LEVELS)) -> DataFrame:
    """Build a fixed-size count-min sketch of n-grams up to ``max_n``, as ``(cell, uses)`` rows."""
    windows = token_windows(documents.select(_hash_tokens(col("tokens"))), max_n)
    hashes = [zeroifnull(_hash_ngram(n)) for n in range(1, max_n + 1)]
    [(num_hashes,)] = documents.agg(max_n * total(size("tokens"))).collect()
    cells = sum_matrices(
        windows.select(array(*hashes)), _build_count_min_sketch, numbers=num_hashes
    )
    return cells.select("cell", col("value").cast("long").alias("uses")).where(
        "uses > 0"
    )


def compute_sketch_totals(
    sketch: DataFrame, levels: Sequence[int] = NGRAM_LEVELS
) -> DataFrame:
    """Return the total n-gram count per level as ``(n, runs)``.

    Every sketch row counts each occurrence once, so only the first row of each level is summed.
    """
    sketch_row = floor(col("cell") / SKETCH_WIDTH)
    totals = [
        struct(
            lit(n).alias("n"),
            total(when(sketch_row == (n - 1) * SKETCH_DEPTH, col("uses"))).alias(
                "runs"
            ),
        )
        for n in levels
    ]
    return sketch.agg(array(*totals).alias("totals")).select(inline("totals"))


def estimate_phrase_counts(
    sketch: DataFrame, totals: DataFrame, searches: DataFrame, mode: str = "words"
) -> DataFrame:
    """Estimate counts for ``(search_id, phrase)`` rows from a sketch and its n-gram totals.

    The estimates never undercount.
    """
    n = array_size("tokens")
    phrase_hash = xxhash64("tokens")
    cells = [
        ((n - 1) * SKETCH_DEPTH + row).cast("long") * SKETCH_WIDTH
        + shiftright(phrase_hash, row * SKETCH_BITS).bitwiseAND(SKETCH_WIDTH - 1)
        for row in range(SKETCH_DEPTH)
    ]
    hashed = searches.select("search_id", _hash_tokens(tokenize("phrase", mode)))
    probes = hashed.select(
        "search_id", n.alias("n"), explode(array(*cells)).alias("cell")
    )
    return (
        lookup(probes.join(broadcast(totals), "n"), sketch, "cell", "left")
        .groupBy("search_id", "n", "runs")
        .agg(F.min(zeroifnull("uses")).alias("uses"))
    )


def approx_length_quantiles(
    documents: DataFrame, by: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of tokens per document, with a rank error of at most 0.1 percent."""
    fractions = [percentile / 100 for percentile in percentiles]
    doc_length = array_size("tokens").cast("long")
    group_stats = documents.groupBy(by).agg(
        count("*").alias("texts"),
        percentile_approx(doc_length, fractions, QUANTILE_ACCURACY).alias("tokens"),
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), "tokens")
    return group_stats.select(by, "texts", inline(pairs)).select(
        by, "percentile", "texts", "tokens"
    )


def estimate_word_trend(
    texts: DataFrame, records: DataFrame, word: str, by: str, one_in: int = 10
) -> DataFrame:
    """Estimate a word's trend from a ``1 / one_in`` sample of ``(line_no, filename, text)`` rows.

    Documents are sampled by filename hash, so the sample is deterministic. Texts outside the
    sample are neither shuffled nor tokenized.
    """
    is_sampled = pmod(xxhash64("filename"), lit(one_in)) == 0
    text_if_sampled = when(is_sampled, col("text")).otherwise("")
    documents = latest_texts(
        texts.dropna(subset="text").withColumn("text", text_if_sampled)
    )
    catalogued = records.select("filename", by).join(
        documents["filename", "text"], "filename"
    )
    tokenized = catalogued.select(
        by, when(is_sampled, tokenize("text")).alias("tokens")
    )
    estimates = tokenized.groupBy(by).agg(
        count("*").alias("texts"),
        count("tokens").alias("sampled_texts"),
        (one_in * total(array_size("tokens"))).alias("est_tokens"),
        (one_in * total(count_phrase(col("tokens"), [{word}]))).alias("est_hits"),
    )
    return estimates.withColumn("per_million", per_million("est_hits", "est_tokens"))


def _hash_tokens(tokens: Column) -> Column:
    """Hash each token once, so n-gram hashes are computed from integers rather than strings."""
    return transform(tokens, lambda token: xxhash64(token)).alias("tokens")


def _hash_ngram(n: int) -> Column:
    """Hash the first ``n`` tokens of a window; null if fewer remain in the document."""
    return when(col(f"w{n}").isNotNull(), xxhash64(*word_columns(n)))


def _build_count_min_sketch(hashes: np.ndarray) -> np.ndarray:
    """Count n-grams from one hash column per level; each sketch row uses a separate bit range."""
    cells = np.zeros((hashes.shape[1], SKETCH_DEPTH, SKETCH_WIDTH), dtype=np.int64)
    for level, column in enumerate(hashes.T):
        ngram_hashes = column[column != 0]
        for row in range(SKETCH_DEPTH):
            buckets = (ngram_hashes >> row * SKETCH_BITS) & (SKETCH_WIDTH - 1)
            cells[level, row] = np.bincount(buckets, minlength=SKETCH_WIDTH)
    return cells
