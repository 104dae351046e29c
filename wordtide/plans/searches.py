"""Jobs that run saved searches against a stored index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wordtide.fields import named
from wordtide.operators.contexts import (
    MIN_USES,
    CONTEXT_WIDTH,
    collocates,
    join_tokens,
    decode_contexts,
    with_contexts,
)
from wordtide.operators.lookup import broadcast_if_small
from wordtide.operators.positions import (
    occurrences,
    resolve_phrases,
    postings_to_sequences,
)
from wordtide.operators.searches import answer_searches, check_searches, facet_counts
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    WORDS,
    IndexSettings,
    open_corpus,
    read_or_empty,
    read_positions,
    to_report_tables,
    require_positions,
    time_measures,
)
from wordtide.runtime import materialize
from wordtide.sources.store import Store

ANSWERS = "search_answers"
FACETS = "search_facets"
OCCURRENCES = "phrase_occurrences"
QUOTATIONS = "phrase_quotations"
COLLOCATES = "phrase_collocates"


def run_saved_searches(
    index: Store, searches_df: DataFrame, output: Store
) -> DataFrame:
    """Store and return the results of a table of searches, and report invalid searches."""
    settings = IndexSettings.of(index)
    measures = time_measures(index)
    checked_df = check_searches(
        searches_df, list(measures), settings.mode, settings.levels
    )
    is_valid = col("reason").isNull()
    results_df = answer_searches(
        open_corpus(index), checked_df.where(is_valid).drop("reason"), measures
    )
    output.replace(
        {ANSWERS: results_df}
        | to_report_tables(invalid_searches=checked_df.where(~is_valid))
    )
    return output.read(ANSWERS)


def search_facet_counts(
    index: Store, searches_df: DataFrame, fields: Sequence[str], output: Store
) -> DataFrame:
    """Store and return each search's hit counts per value of the given categorical fields."""
    settings = IndexSettings.of(index)
    checked_df = check_searches(searches_df, None, settings.mode, settings.levels)
    is_valid = col("reason").isNull()
    facets_df = facet_counts(
        open_corpus(index), checked_df.where(is_valid).drop("reason"), fields
    )
    output.replace(
        {FACETS: facets_df}
        | to_report_tables(invalid_searches=checked_df.where(~is_valid))
    )
    return output.read(FACETS)


def locate_phrases(
    index: Store, phrases_df: DataFrame, output: Store, *fields: str
) -> DataFrame:
    """Store and return ``(phrase, filename, pos, n, *fields)`` for each occurrence of a ``phrase``.

    A phrase may have any number ``n`` of tokens, which must match exactly. ``pos`` is the 1-based
    position of its first token. Phrases with no tokens or an out-of-vocabulary word are reported.
    """
    matches_df, report = _find_occurrences(index, phrases_df)
    records_df = open_corpus(index).documents("doc_id", "filename", *fields)
    occurrences_df = records_df.join(broadcast_if_small(matches_df), "doc_id")
    occurrences_df = occurrences_df.select(
        "phrase", "filename", "pos", "n", *map(named, fields)
    )
    output.replace({OCCURRENCES: occurrences_df} | report)
    return output.read(OCCURRENCES)


def quote_phrases(
    index: Store,
    phrases_df: DataFrame,
    output: Store,
    *fields: str,
    width: int = CONTEXT_WIDTH,
) -> DataFrame:
    """Like :func:`locate_phrases`, with each occurrence's ``left_context`` and ``right_context``.

    Each context has up to ``width`` tokens, with ``[?]`` for out-of-vocabulary tokens. The source
    text is not needed: only the matching documents are reconstructed from the positional index.
    """
    matches_df, report = _find_occurrences(index, phrases_df)
    doc_keys = LookupKeys(
        index, materialize(matches_df.select("doc_id").distinct()), "doc_id"
    )
    records_df = open_corpus(index).documents("doc_id", "filename", *fields)
    records_df = records_df.select("doc_id", struct("*").alias("record"))
    contexts_df = with_contexts(
        matches_df,
        postings_to_sequences(doc_keys.postings()).join(records_df, "doc_id"),
        width,
    )
    quotations_df = decode_contexts(contexts_df, read_or_empty(index, WORDS)).select(
        "phrase",
        "record.filename",
        "pos",
        "n",
        join_tokens("before").alias("left_context"),
        join_tokens("after").alias("right_context"),
        *(col("record")[name].alias(name) for name in fields),
    )
    output.replace({QUOTATIONS: quotations_df} | report)
    return output.read(QUOTATIONS)


def phrase_collocates(
    index: Store,
    phrases_df: DataFrame,
    output: Store,
    width: int = CONTEXT_WIDTH,
    min_uses: int = MIN_USES,
) -> DataFrame:
    """Store and return the words that occur within ``width`` tokens of each ``phrase``.

    See :func:`wordtide.operators.contexts.collocates` for the output schema. Phrases are matched
    and reported as in :func:`locate_phrases`.
    """
    matches_df, report = _find_occurrences(index, phrases_df)
    doc_keys = LookupKeys(
        index, materialize(matches_df.select("doc_id").distinct()), "doc_id"
    )
    contexts_df = with_contexts(
        matches_df, postings_to_sequences(doc_keys.postings()), width
    )
    collocates_df = collocates(contexts_df, read_or_empty(index, WORDS), min_uses)
    output.replace({COLLOCATES: collocates_df} | report)
    return output.read(COLLOCATES)


def _find_occurrences(
    index: Store, phrases_df: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return ``(phrase, doc_id, pos, n)`` per occurrence, and a report of unresolvable phrases."""
    require_positions(index)
    resolved_df = resolve_phrases(
        phrases_df, read_or_empty(index, WORDS), IndexSettings.of(index).mode
    )
    matches_df = materialize(occurrences(read_positions(index), resolved_df))
    return matches_df, to_report_tables(
        impossible_phrases=resolved_df.select("phrase", "reason").dropna()
    )
