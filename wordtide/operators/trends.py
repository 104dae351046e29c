"""Compute the frequency of a word or phrase per million words, over time or by any other field."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    least,
    left,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
)

from wordtide.fields import named
from wordtide.functions.expressions import (
    isin_bulk,
    create_local_df,
    per_million,
    total,
)
from wordtide.functions.stems import stem
from wordtide.functions.tokens import tokenize
from wordtide.operators.corpus import Corpus, Spellings
from wordtide.operators.ngrams import gram
from wordtide.operators.ranking import top_n_per_group
from wordtide.runtime import materialize

WILDCARD = "*"

# Two tokens match under a collation if it normalizes them to equal, non-null forms.
COLLATIONS: dict[str, Callable[[Column], Column]] = {
    "exact": lambda token: token,
    "lowercase": lower,
    "any_accent": lambda token: collate(token, "UNICODE_CI_AI"),
    "stem": stem,
    "any_stress": lambda token: regexp_replace(token, r"\A([A-Z]{2})[012]\z", "$1"),
}


@dataclass(frozen=True)
class Search:
    """A phrase to search for. Hits for the phrases in ``also`` are added to its count."""

    phrase: str
    collation: str = "exact"
    also: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.collation not in COLLATIONS:
            raise ValueError(
                f"Unknown collation {self.collation!r}; choose from {[*COLLATIONS]}"
            )


def count_search_hits(
    corpus: Corpus, searches: Sequence[Search], *fields: str
) -> DataFrame:
    """Return the ``fields`` of every record with ``hits``, an array of one count per search."""
    return _hits(corpus, _resolve_searches(corpus, searches), *fields)


def trend(corpus: Corpus, searches: Sequence[Search], by: Sequence[str]) -> DataFrame:
    """Evaluate several searches in one pass, grouping records by the ``by`` fields.

    Returns ``(phrase, words_collation, *by, texts, nwords, hits, hit_texts, per_million)``. Every
    record counts toward ``nwords``, so a group with words but no hits has a rate of 0.

    If every search resolves to a single spelling of a single word, results are read from the stored
    totals, provided they cover the fields. Totals cannot give the distinct count of texts that
    contain either of two spellings.
    """
    resolved_searches = _resolve_searches(corpus, searches)
    totals = corpus.stored_totals
    if totals and totals.can_group(by) and all(map(_is_single_word, resolved_searches)):
        aggregated_df = _aggregate_from_totals(corpus, resolved_searches, by)
    else:
        aggregated_df = _aggregate_from_records(corpus, resolved_searches, by)
    results = [
        struct(
            lit(" + ".join((search.phrase, *search.also))).alias("phrase"),
            lit(search.collation).alias("words_collation"),
            col("_hits")[i].alias("hits"),
            col("_hit_texts")[i].alias("hit_texts"),
        )
        for i, search in enumerate(searches)
    ]
    group_cols = [named(field) for field in by]
    return (
        aggregated_df.select(*group_cols, "texts", "nwords", inline(array(*results)))
        .select(
            "phrase",
            "words_collation",
            *group_cols,
            "texts",
            "nwords",
            "hits",
            "hit_texts",
        )
        .withColumn("per_million", per_million("hits", "nwords"))
    )


def smooth(
    rates: DataFrame, series_cols: Sequence[str], ordinal: Column, span: Column
) -> DataFrame:
    """Add ``smoothed``: each series' moving average of ``per_million`` over ``ordinal`` ± ``span``.

    A window frame cannot vary by series, but the span can. So each row reads a running total just
    before and just after its span, and takes the difference: three rows per bucket at any span.
    Rows with a null ordinal cannot be ordered in time and are dropped.
    """
    centre = ordinal.cast("decimal(20,0)")
    events = posexplode(array(centre - span, centre, centre + span)).alias(
        "_event", "_at"
    )
    sign = col("_event") - 1
    rate = when(sign == 0, col("per_million"))
    running_window = (
        Window.partitionBy(*series_cols)
        .orderBy("_at", "_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals_df = (
        rates.where(ordinal.isNotNull())
        .select("*", events)
        .withColumns(
            {
                "_sum": sign * F.sum(rate).over(running_window),
                "_count": sign * count(rate).over(running_window),
            }
        )
    )
    mean = try_divide(F.sum("_sum"), F.sum("_count"))
    return running_totals_df.groupBy(*map(named, rates.columns)).agg(
        mean.alias("smoothed")
    )


def top_documents(
    corpus: Corpus,
    search: Search,
    by: str,
    limit: int = 10,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Return the top records for each point of a trend: most hits first, then the shortest."""
    records = count_search_hits(
        corpus, [search], by, "filename", "nwords", *extra_fields
    )
    matched_df = records.withColumn("hits", explode("hits")).where(col("hits") > 0)
    top_df = top_n_per_group(
        matched_df, [by], [desc("hits"), "nwords", "filename"], limit
    )
    return top_df.select(by, "place", "filename", "hits", "nwords", *extra_fields)


def wildcard_search(
    corpus: Corpus, pattern: str, collation: str = "exact"
) -> DataFrame:
    """Return ``(gram, uses, texts, share)`` for phrases that match a pattern like ``the * of``."""
    forms = _normalize_phrases(corpus, {pattern}, {"exact", collation})[pattern]
    if not forms["exact"]:
        raise ValueError(f"The pattern {pattern!r} has no tokens")
    spellings = _lookup_spellings(corpus, collation, set(forms[collation]))
    allowed_spellings = [
        None if token == WILDCARD else spellings[form]
        for token, form in zip(forms["exact"], forms[collation])
    ]
    gram_col = gram(len(allowed_spellings)).alias("gram")
    matched_df = materialize(
        corpus.fitting(allowed_spellings).select(gram_col, "uses", "texts")
    )
    return matched_df.withColumn(
        "share", col("uses") / matched_df.agg(F.sum("uses")).scalar()
    )


def concordance(
    documents: DataFrame, word: str, collation: str = "lowercase", width: int = 5
) -> DataFrame:
    """Replace ``tokens`` with one row per occurrence of ``word``, with left and right context."""
    normalize = COLLATIONS[collation]

    def index_if_match(token: Column, index: Column) -> Column:
        return when(normalize(token) == normalize(lit(word)), index)

    def build_concordance_line(index: Column) -> Column:
        left_width = least(index, lit(width))
        return struct(
            (index + 1).alias("pos"),
            get("tokens", index).alias("token"),
            array_join(
                F.slice("tokens", index - left_width + 1, left_width), " "
            ).alias("left_context"),
            array_join(F.slice("tokens", index + 2, width), " ").alias("right_context"),
        )

    match_indices = array_compact(transform("tokens", index_if_match))
    return documents.select(
        "*", inline(transform(match_indices, build_concordance_line))
    ).drop("tokens")


def _hits(
    corpus: Corpus, resolved_searches: Sequence[set[Spellings]], *fields: str
) -> DataFrame:
    phrases = list(
        {phrase for alternatives in resolved_searches for phrase in alternatives}
    )
    hits_per_search = [
        sum(col("hits")[phrases.index(phrase)] for phrase in alternatives)
        for alternatives in resolved_searches
    ]
    return corpus.hits(phrases, *fields).withColumn("hits", array(*hits_per_search))


def _aggregate_from_records(
    corpus: Corpus, resolved_searches: Sequence[set[Spellings]], by: Sequence[str]
) -> DataFrame:
    id_cols = corpus.id_columns(by)
    hit_cols = [col("hits")[i] for i in range(len(resolved_searches))]
    grouped = _hits(corpus, resolved_searches, *id_cols, "nwords").groupBy(
        *map(named, id_cols)
    )
    grouped = grouped.agg(
        count("*").alias("texts"),
        F.sum("nwords").alias("nwords"),
        array(*map(F.sum, hit_cols)).alias("_hits"),
        array(*(count_if(hit_col > 0) for hit_col in hit_cols)).alias("_hit_texts"),
    )
    return corpus.with_labels(grouped, by)


def _aggregate_from_totals(
    corpus: Corpus, resolved_searches: Sequence[set[Spellings]], by: Sequence[str]
) -> DataFrame:
    words = [next(iter(spellings), None) for [(spellings,)] in resolved_searches]
    word_ids = dict(
        corpus.words.where(col("word").isin(*words)).select("word", "word_id").collect()
    )
    word_totals_df = corpus.stored_totals.word_sums(by).where(
        isin_bulk("word_id", word_ids.values())
    )
    combined_df = corpus.stored_totals.sizes(by).unionByName(
        word_totals_df.withColumnRenamed("texts", "hit_texts"), allowMissingColumns=True
    )

    def sum_per_word(metric: str) -> Column:
        word_metrics = (
            when(col("word_id") == word_ids.get(word), col(metric)) for word in words
        )
        return array(*map(total, word_metrics))

    return combined_df.groupBy(*map(named, by)).agg(
        total("texts").alias("texts"),
        F.sum("nwords").alias("nwords"),
        sum_per_word("uses").alias("_hits"),
        sum_per_word("hit_texts").alias("_hit_texts"),
    )


def _is_single_word(alternatives: set[Spellings]) -> bool:
    token_spellings = [spellings for phrase in alternatives for spellings in phrase]
    return len(token_spellings) == 1 and len(token_spellings[0]) <= 1


def _resolve_searches(
    corpus: Corpus, searches: Sequence[Search]
) -> list[set[Spellings]]:
    """Tokenize the phrases in the corpus's mode and look up the spellings that match each token."""
    phrases = {
        phrase for search in searches for phrase in (search.phrase, *search.also)
    }
    collations = {search.collation for search in searches}
    forms = _normalize_phrases(corpus, phrases, collations)
    spellings = {
        name: _lookup_spellings(
            corpus, name, {form for row in forms.values() for form in row[name]}
        )
        for name in collations
    }

    def resolve_phrase(phrase: str, collation: str) -> Spellings:
        if not forms[phrase][collation]:
            raise ValueError(f"The phrase {phrase!r} has no tokens")
        return tuple(
            frozenset(spellings[collation][form]) for form in forms[phrase][collation]
        )

    return [
        {
            resolve_phrase(phrase, search.collation)
            for phrase in (search.phrase, *search.also)
        }
        for search in searches
    ]


def _normalize_phrases(
    corpus: Corpus, phrases: set[str], collations: set[str]
) -> dict[str, Row]:
    """Map each phrase to a row holding its tokens, normalized under each collation."""
    phrases_df = create_local_df(
        corpus.records.sparkSession, [(text,) for text in phrases], "text string"
    )
    tokens = tokenize("text", corpus.mode)
    normalized_cols = [
        transform(tokens, COLLATIONS[name]).alias(name) for name in collations
    ]
    return {
        row.text: row for row in phrases_df.select("text", *normalized_cols).collect()
    }


def _lookup_spellings(
    corpus: Corpus, collation: str, forms: set[str | None]
) -> dict[str, set[str]]:
    if collation == "exact":
        return {form: {form} for form in forms}
    words = corpus.words_with_lowercase() if collation == "lowercase" else corpus.words
    form_col = COLLATIONS[collation](col("word"))
    if collation in words.columns:
        form_col = col(collation)
    elif collation == "stem":
        # Stemming is slow but never changes a word's first letter, so prefilter on that.
        initials = {form[0] for form in forms if form}
        words = words.where(lower(left("word", lit(1))).isin(*initials))
    elif collation == "any_accent":
        # Forms that are equal under the collation can differ as strings, so use the requested form.
        forms_df = create_local_df(
            words.sparkSession, [(form,) for form in forms], "form string"
        )
        words = words.join(
            broadcast(forms_df), form_col == COLLATIONS[collation](col("form"))
        )
        form_col = col("form")
    normalized_df = words.select("word", form_col.alias("form"))
    spellings = defaultdict(set)
    for word, form in normalized_df.where(col("form").isin(*forms)).collect():
        spellings[form].add(word)
    return spellings
