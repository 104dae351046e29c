"""Group and aggregate spelling variants that differ only in case and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from wordtide.fields import named
from wordtide.functions.expressions import per_million, total
from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import lookup
from wordtide.operators.trends import COLLATIONS
from wordtide.runtime import materialize


def group_spelling_variants(words: DataFrame) -> DataFrame:
    """Return ``(word, label, spellings)``: each word with its variant group's label and size.

    A group contains the words that match under the ``any_accent`` collation. Its label is the
    spelling with the lowest ID, so it stays stable as counts change and spellings are added. If the
    vocabulary has no IDs, the label is the most frequent spelling, which would get the lowest ID.
    """
    precedence = (
        -col("word_id") if "word_id" in words.columns else struct("uses", "word")
    )
    normalized = COLLATIONS["any_accent"](col("word")).alias("form")
    label = max_by("word", precedence).alias("label")
    groups = words.groupBy(normalized).agg(label, count("*").alias("spellings"))
    return words.select("word", normalized).join(groups, "form").drop("form")


def spelling_trends(corpus: Corpus, field: str) -> DataFrame:
    """Compute the combined frequency of each word with multiple spellings, per value of a field.

    Returns ``(label, <field>, spellings, uses, label_uses, nwords, per_million)`` for the field
    values where the word occurs. ``label_uses`` counts only the canonical spelling, which helps
    distinguish a change in spelling convention from a change in word usage.
    """
    groups = materialize(
        group_spelling_variants(corpus.words).where(col("spellings") > 1)
    )
    label_uses = total(when(col("word") == col("label"), col("uses"))).alias(
        "label_uses"
    )
    labelled = lookup(materialize(corpus.word_uses(field)), groups, "word")
    totals = labelled.groupBy("label", named(field), "spellings")
    totals = totals.agg(F.sum("uses").alias("uses"), label_uses)
    joined = lookup(
        totals,
        materialize(corpus.lengths(field).drop("texts")),
        field,
        null_matches=True,
    )
    return joined.withColumn("per_million", per_million("uses", "nwords"))
