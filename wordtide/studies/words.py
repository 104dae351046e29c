"""Word-level statistics: keyness, dispersion, lexical diversity and TF-IDF keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log2,
    try_divide,
    zeroifnull,
)

from wordtide.functions.expressions import exact_product
from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import lookup
from wordtide.operators.ranking import top_n_per_group
from wordtide.runtime import materialize

# Critical value of the log-likelihood statistic at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def log_likelihood(
    uses: Column, other_uses: Column, size: Column, other_size: Column
) -> Column:
    """Compute a word's log-likelihood keyness between two subcorpora (Rayson and Garside, 2000)."""
    pooled_rate = try_divide(uses + other_uses, size + other_size)

    def term(observed: Column, subcorpus_size: Column) -> Column:
        return zeroifnull(
            observed * log(try_divide(observed, subcorpus_size * pooled_rate))
        )

    return 2 * (term(uses, size) + term(other_uses, other_size))


def distinctive_words(
    corpus: Corpus, field: str, threshold: float = SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Find significantly overrepresented words for each non-null value of a field."""
    counts = _add_marginal_totals(materialize(corpus.word_uses(field)), field)
    uses, size = col("uses"), col("group_uses")
    other_uses = col("word_uses") - uses
    other_size = col("all_uses") - size
    is_overrepresented = exact_product(uses, other_size) > exact_product(
        other_uses, size
    )
    scored = counts.where(col(field).isNotNull() & is_overrepresented).select(
        field,
        "word",
        "uses",
        other_uses.alias("other_uses"),
        log_likelihood(uses, other_uses, size, other_size).alias("log_likelihood"),
    )
    return scored.where(col("log_likelihood") >= threshold)


def word_dispersion(corpus: Corpus, field: str) -> DataFrame:
    """Measure how unevenly each word is distributed over the groups of a field (Gries's DP, 2008).

    0 means the word is distributed like the corpus; values near 1 mean it is concentrated in a few
    groups. Positive and negative deviations from the expected shares cancel out, so summing the
    positive ones is sufficient and only the groups that contain the word need a row.
    """
    counts = materialize(corpus.word_uses(field, texts=True))
    deviation = col("uses") / col("word_uses") - col("group_uses") / col("all_uses")
    return (
        _add_marginal_totals(counts, field)
        .groupBy("word")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("texts").alias("texts"),
            count("*").alias("groups"),
            F.sum(greatest(deviation, lit(0.0))).alias("dispersion"),
        )
    )


def lexical_diversity(corpus: Corpus, field: str) -> DataFrame:
    """Compute lexical diversity metrics for each non-empty group.

    The distinct word count grows with group size, so groups are better compared by Yule's K (higher
    means more repetition) or by the entropy of their word distribution, in bits.
    """
    uses = col("uses").cast("double")
    size = F.sum(uses)
    return (
        corpus.word_uses(field)
        .groupBy(field)
        .agg(
            F.sum("uses").alias("nwords"),
            count("*").alias("distinct_words"),
            count_if(uses == 1).alias("words_used_once"),
            (1e4 * F.sum(uses * (uses - 1)) / (size * size)).alias("yule_k"),
            (log2(size) - F.sum(uses * log2(uses)) / size).alias("entropy"),
        )
    )


def document_keywords(corpus: Corpus, limit: int = 5) -> DataFrame:
    """Return each document's top words by TF-IDF, comparing scores to nine decimal places."""
    [(num_documents,)] = (
        corpus.documents("nwords").agg(count_if(col("nwords") > 0)).collect()
    )
    doc_frequencies = materialize(corpus.totals(1, texts=True).drop("uses"))
    scored = lookup(corpus.counts([1], "filename"), doc_frequencies, "w1").select(
        "filename",
        col("w1").alias("word"),
        "uses",
        "texts",
        (col("uses") * log(lit(num_documents) / col("texts"))).alias("score"),
    )
    quantized_score = floor(col("score") * 1e9 + 0.5)
    top = top_n_per_group(scored, ["filename"], [quantized_score.desc(), "word"], limit)
    return top.select("filename", "place", "word", "uses", "texts", "score")


def _add_marginal_totals(counts: DataFrame, field: str) -> DataFrame:
    """Add per-word, per-group and grand totals to materialized ``(word, field, uses)`` rows."""
    word_totals = materialize(
        counts.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    )
    group_totals = materialize(
        counts.groupBy(field).agg(F.sum("uses").alias("group_uses"))
    )
    joined = lookup(
        lookup(counts, word_totals, "word"), group_totals, field, null_matches=True
    )
    return joined.withColumn("all_uses", group_totals.agg(F.sum("group_uses")).scalar())
