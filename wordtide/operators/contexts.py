"""Context windows around phrase occurrences, for concordance lines and collocate counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    try_divide,
)

from wordtide.fields import named
from wordtide.operators.lookup import fits_broadcast, lookup
from wordtide.operators.vocabulary import encode_tokens
from wordtide.runtime import materialize

CONTEXT_WIDTH = 5
MIN_USES = 3

# Placeholder for an out-of-vocabulary token in a concordance line.
UNKNOWN_TOKEN = "[?]"


def with_contexts(
    matches: DataFrame, documents: DataFrame, width: int = CONTEXT_WIDTH
) -> DataFrame:
    """Add up to ``width`` tokens ``before`` and ``after`` each ``(doc_id, pos, n)`` match.

    ``documents`` has ``(doc_id, tokens)``; its other columns are added too. Matches are grouped by
    document and sliced after the join, so tokens are shuffled once and contexts are never shuffled.
    """
    if width < 1:
        raise ValueError("A context needs a width of 1 or more")
    span_cols = ["pos", "n", *matches.drop("doc_id", "pos", "n").columns]

    def add_context(span: Column) -> Column:
        left_width = least(span["pos"] - 1, lit(width))
        return struct(
            *(span[name].alias(name) for name in span_cols),
            F.slice("tokens", span["pos"] - left_width, left_width).alias("before"),
            F.slice("tokens", span["pos"] + span["n"], width).alias("after"),
        )

    spans = collect_list(struct(*map(named, span_cols))).alias("spans")
    joined = documents.join(matches.groupBy("doc_id").agg(spans), "doc_id")
    contexts = joined.withColumn("span", explode("spans")).withColumn(
        "span", add_context(col("span"))
    )
    return contexts.select(
        "doc_id", "span.*", *map(named, documents.drop("doc_id", "tokens").columns)
    )


def decode_contexts(contexts: DataFrame, words: DataFrame) -> DataFrame:
    """Decode the word ids in ``before`` and ``after``. Out-of-vocabulary ids become null."""
    id_to_word = words.select("word_id", "word").toDF("word", "spelling")
    split_pos = col("_cut")
    temp_cols = {"tokens": concat("before", "after"), "_cut": size("before")}
    lines = contexts.withColumns(temp_cols | {"_line": monotonically_increasing_id()})
    lines = lines.drop("before", "after")
    # If the vocabulary is too large to broadcast, the line id is a join key and must be stable.
    lines = lines if fits_broadcast(id_to_word) else materialize(lines)
    decoded = encode_tokens(lines, id_to_word, key="_line", to="spelling")
    before = F.slice("tokens", 1, split_pos)
    after = F.slice("tokens", split_pos + 1, size("tokens"))
    return decoded.withColumns({"before": before, "after": after}).drop(
        *temp_cols, "_line"
    )


def join_tokens(tokens: str) -> Column:
    """Join an array of decoded tokens with spaces, replacing nulls with ``UNKNOWN_TOKEN``."""
    return array_join(tokens, " ", UNKNOWN_TOKEN)


def collocates(
    contexts: DataFrame, words: DataFrame, min_uses: int = MIN_USES
) -> DataFrame:
    """Count the words in each ``phrase``'s contexts, keeping those with at least ``min_uses``.

    Returns ``(phrase, word, uses, uses_before, texts, lift)``. A token counts once for each context
    window that contains it. ``lift`` is the word's relative frequency among in-vocabulary context
    tokens divided by its relative frequency in the vocabulary, or null if it has no uses there.
    """
    sides = posexplode(array("before", "after")).alias("side", "tokens")
    context_tokens = contexts.select("phrase", "doc_id", sides).withColumn(
        "word_id", explode("tokens")
    )
    by_document = context_tokens.where(isnotnull("word_id")).groupBy(
        "phrase", "word_id", "doc_id"
    )
    uses_before = count_if(col("side") == 0).alias("uses_before")
    by_pair = by_document.agg(count("*").alias("uses"), uses_before).groupBy(
        "phrase", "word_id"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("uses", "uses_before"))
    pair_counts = materialize(by_pair.agg(*sum_exprs, count("*").alias("texts")))

    context_sizes = materialize(
        pair_counts.groupBy("phrase").agg(F.sum("uses").alias("size"))
    )
    baseline_freq = try_divide(
        "uses", words.agg(F.sum(col("uses").cast("double"))).scalar()
    )
    baselines = materialize(
        words.select("word_id", "word", baseline_freq.alias("usual"))
    )
    frequent_pairs = pair_counts.where(col("uses") >= min_uses)
    joined = lookup(
        lookup(frequent_pairs, context_sizes, "phrase"), baselines, "word_id"
    )
    lift = try_divide(col("uses") / col("size"), "usual").alias("lift")
    return joined.select("phrase", "word", "uses", "uses_before", "texts", lift)
