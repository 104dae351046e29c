"""Data quality and consistency checks across the tables of a load or an index."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide.fields import named
from wordtide.functions.expressions import total
from wordtide.operators.lookup import lookup
from wordtide.operators.ngrams import word_columns


def refuse_repeats(rows: DataFrame, *keys: str) -> None:
    """Raise ValueError if any of the key columns contains duplicates or nulls."""
    [(row_count, *distinct_counts)] = rows.agg(
        count("*"), *map(count_distinct, keys)
    ).collect()
    for key, distinct_count in zip(keys, distinct_counts):
        if distinct_count != row_count:
            raise ValueError(
                f"{key} must be unique, but has {distinct_count} values in {row_count} rows"
            )


def reconcile(
    texts: DataFrame, catalog: DataFrame, registry: DataFrame, finished_keys: DataFrame
) -> DataFrame:
    """Reconcile the four tables, returning one summary row per filename found in any of them.

    ``status`` is ``matched``, ``uncatalogued`` (a text but no record), ``no_text``, or ``stale``
    (only an id or a finished key). The tables are unioned rather than joined, so duplicate keys
    cannot cause fan-out. Texts are compared by SHA-256 to avoid shuffling their contents.
    """
    text_versions = (
        texts.groupBy("filename", sha2("text", 256).alias("version"))
        .agg(count("text").alias("text_rows"))
        .drop("version")
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            text_versions,
            catalog.select("filename", lit(1).alias("catalog_rows")),
            registry.select("filename", "doc_id"),
            finished_keys.select("filename", lit(True).alias("finished")),
        ],
    )
    has_text = col("text_rows") > 0
    has_record = col("catalog_rows") > 0
    status = (
        when(has_text & has_record, "matched")
        .when(has_text, "uncatalogued")
        .when(has_record, "no_text")
        .otherwise("stale")
    )
    return (
        unioned.where(col("filename").isNotNull())
        .groupBy("filename")
        .agg(
            total("text_rows").alias("text_rows"),
            count_if(has_text).alias("text_versions"),
            total("catalog_rows").alias("catalog_rows"),
            F.max("doc_id").alias("doc_id"),
            (count("finished") > 0).alias("finished"),
        )
        .withColumn("status", status)
    )


def find_unknown_words(documents: DataFrame, words: DataFrame) -> DataFrame:
    """Report the out-of-vocabulary tokens in ``(filename, feed, tokens)`` documents.

    ``other_case_known`` flags tokens that have a case-insensitive match in ``words``.
    """
    tokens = documents.select("filename", "feed", explode("tokens").alias("word"))
    per_feed = (
        lookup(tokens, words.select("word"), "word", "left_anti")
        .groupBy("word", "feed")
        .agg(count("*").alias("uses"), count_distinct("filename").alias("texts"))
    )
    per_word = per_feed.groupBy("word").agg(
        F.sum("uses").alias("uses"),
        F.sum("texts").alias("texts"),
        count("feed").alias("feeds"),
    )
    lowercase_vocab = words.select(lower("word").alias("lowercase")).distinct()
    return per_word.join(
        lowercase_vocab, lower("word") == col("lowercase"), "left"
    ).select(*per_word.columns, col("lowercase").isNotNull().alias("other_case_known"))


def widen_count(column: str) -> Column:
    """Cast a count to a wide decimal so that summing corrupt values cannot overflow."""
    return col(column).cast("decimal(28,0)")


def checksum(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of row hashes, to compare tables without a shuffle.

    The result is independent of row and column order, but depends on the column types.
    """
    hashes = rows.select(xxhash64(*map(named, sorted(rows.columns))).alias("hash"))
    [(row_count, digest)] = hashes.agg(count("*"), total(widen_count("hash"))).collect()
    return row_count, int(digest)


def malformed_reason(max_n: int) -> Column:
    """Return the reason a ``(doc_id, n, w1, ..., uses)`` row is malformed, or null if valid."""
    n = col("n")
    invalid_word_checks = (
        isnull(word) == (n > i) for i, word in enumerate(word_columns(max_n))
    )
    return (
        when(~n.between(1, max_n), "bad_level")
        .when(isnull("doc_id"), "no_document")
        .when(zeroifnull("uses") <= 0, "bad_uses")
        .when(reduce(or_, invalid_word_checks), "bad_word_ids")
    )


def compare_shards(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return ``(batch_id, n, agrees)``: whether the ``ngram_rows`` and ``uses`` totals match."""
    metrics = ("ngram_rows", "uses")
    signed_dfs = (
        df.select(
            "batch_id",
            "n",
            *((sign * widen_count(name)).alias(name) for name in metrics),
        )
        for sign, df in ((1, actual), (-1, expected))
    )
    totals_match = reduce(and_, (total(name) == 0 for name in metrics)).alias("agrees")
    return (
        reduce(DataFrame.union, signed_dfs).groupBy("batch_id", "n").agg(totals_match)
    )


def count_index_violations(
    counts: DataFrame,
    levels: Sequence[int],
    shards: DataFrame,
    words: DataFrame,
    registry: DataFrame,
    lengths: DataFrame,
    **reference_tables: DataFrame,
) -> DataFrame:
    """Run integrity checks on an index's tables and return ``(rule, checked, violations)``.

    Args:
        counts: N-gram counts for all ``levels``, as ``(doc_id, n, w1, ..., uses)``.
        shards: The result of :func:`compare_shards`.
        reference_tables: Additional tables that must contain every counted ``doc_id``. Each
            keyword adds a rule named ``counted_documents_are_<keyword>``.
    """
    max_n = max(levels)
    used_word_ids = counts.select(
        explode(array(*word_columns(max_n))).alias("word_id")
    ).dropna()
    vocab_ids = words.select("word_id", lit(True).alias("listed")).distinct()
    used_word_ids = used_word_ids.distinct().join(vocab_ids, "word_id", "left")

    # A document with L words has at most L - n + 1 n-grams, and exactly L unigrams.
    ngram_totals = counts.groupBy("doc_id", "n").agg(
        F.sum(widen_count("uses")).alias("uses")
    )
    unigram_count = when(col("n") == 1, col("uses")).alias("counted")
    reference_tables = {"registered": registry, **reference_tables}
    doc_dfs = [
        ngram_totals.select(
            "doc_id", "n", unigram_count, (col("uses") + col("n") - 1).alias("needed")
        ),
        lengths.select("doc_id", zeroifnull("nwords").alias("nwords")),
        *(
            table.select("doc_id", lit(True).alias(name))
            for name, table in reference_tables.items()
        ),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), doc_dfs)
    max_exprs = (F.max(name).alias(name) for name in unioned.columns[1:])
    documents = unioned.groupBy("doc_id").agg(*max_exprs)
    nwords = zeroifnull("nwords")
    is_unique = col("count") == 1
    fits_length = zeroifnull("needed") <= nwords
    if 1 in levels:
        fits_length &= zeroifnull("counted") == nwords
    results = [
        _count_rule_violations(
            words.groupBy("word_id").count(), word_ids_are_unique=is_unique
        ),
        _count_rule_violations(
            words.groupBy("word").count(), words_are_unique=is_unique
        ),
        _count_rule_violations(
            registry.groupBy("doc_id").count(), doc_ids_are_unique=is_unique
        ),
        _count_rule_violations(
            registry.groupBy("filename").count(), filenames_are_unique=is_unique
        ),
        _count_rule_violations(
            counts, counts_are_well_formed=malformed_reason(max_n).isNull()
        ),
        _count_rule_violations(shards, shards_match_their_totals=col("agrees")),
        _count_rule_violations(used_word_ids, counted_words_are_listed=col("listed")),
        _count_rule_violations(
            documents.dropna(how="all", subset=["n", "nwords"]),
            counts_fit_document_lengths=fits_length,
            **{f"counted_documents_are_{name}": col(name) for name in reference_tables},
        ),
    ]
    return reduce(DataFrame.union, results)


def _count_rule_violations(rows: DataFrame, **rules: Column) -> DataFrame:
    results = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("checked"),
            (count("*") - count_if(condition)).alias("violations"),
        )
        for name, condition in rules.items()
    ]
    return rows.agg(array(*results).alias("results")).select(inline("results"))
