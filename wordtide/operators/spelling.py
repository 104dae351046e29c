"""Find all words within a small edit distance of given terms by joining on deletion neighbourhoods.

If two strings are at most k edits apart, then deleting at most k characters from each gives the
same string (Mor and Fraenkel, 1982). Terms and words are therefore joined on these deletion
variants, and the exact distance is computed only for the resulting candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    overlay,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from wordtide.operators.lookup import lookup

MAX_EDITS = 2


def with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one hashed ``variant`` per result of up to ``MAX_EDITS`` deletions."""

    def single_deletions(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, 1))

    variants = array(column)
    for _ in range(MAX_EDITS):
        variants = array_distinct(flatten(transform(variants, single_deletions)))
    exploded_df = df.withColumn("variant", explode(variants))
    return exploded_df.withColumn("variant", xxhash64("variant"))


def find_spelling_candidates(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Join ``(form, variant)`` to ``(word_id, lowercase, variant)`` and filter by edit distance.

    Returns ``(form, word_id, distance)``, where the distance counts insertions, deletions and
    substitutions of one code point. The variants of short words are hot keys, and are salted.
    Neither side is broadcast, since even a short list of words has dozens of variants per word.
    """
    distance = levenshtein("form", "lowercase", MAX_EDITS).alias("distance")
    pairs = lookup(terms, words, "variant", small=False).select(
        "form", "word_id", distance
    )
    return pairs.where(col("distance") >= 0).distinct()


def rank_suggestions(suggestions: DataFrame) -> DataFrame:
    """Add ``place``, the rank within each ``term`` by edit distance, then descending frequency."""
    term_window = Window.partitionBy("term").orderBy(
        "distance", desc("uses"), "word_id"
    )
    return suggestions.withColumn("place", row_number().over(term_window))
