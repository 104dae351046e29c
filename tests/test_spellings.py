"""Tests for case- and accent-insensitive word matching and grouping."""

import pytest

from tests.helpers import rows_of, make_corpus
from wordtide.functions.expressions import create_local_df
from wordtide.operators.trends import Search, trend, wildcard_search
from wordtide.plans.layout import open_corpus
from wordtide.studies.spellings import group_spelling_variants, spelling_trends


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [("café Café café noir", 1990), ("CAFE cafés Nöir x", 2000), ("cafe", None)]
    return make_corpus(spark, [*rows, (None, 2010)])


def test_any_accent_search_ignores_case_and_accents(corpus):
    searches = [
        Search(phrase, "any_accent") for phrase in ("cafe", "CÀFÈ", "cafe nóir", "tea")
    ]
    assert rows_of(
        trend(corpus, searches, ["year"]).where("hits > 0"), "phrase", "year", "hits"
    ) == [
        *(("CÀFÈ", *point) for point in [(1990, 3), (2000, 1), (None, 1)]),
        *(("cafe", *point) for point in [(1990, 3), (2000, 1), (None, 1)]),
        ("cafe nóir", 1990, 1),
    ]
    matches_df = wildcard_search(corpus, "* NOIR", "any_accent")
    assert rows_of(matches_df, "gram") == [("café noir",), ("cafés Nöir",)]


def test_any_accent_search_works_on_stored_index(built):
    trend_df = trend(open_corpus(built), [Search("THÉ", "any_accent")], ["date_year"])
    assert rows_of(trend_df, "date_year", "hits") == [(1970, 1), (2000, 2), (None, 0)]


def test_variants_are_aggregated_under_most_frequent_spelling(corpus):
    assert rows_of(spelling_trends(corpus, "year")) == [
        ("café", 1990, 4, 3, 2, 4, 750_000.0),
        ("café", 2000, 4, 1, 0, 4, 250_000.0),
        ("café", None, 4, 1, 0, 1, 1e6),
        ("noir", 1990, 2, 1, 1, 4, 250_000.0),
        ("noir", 2000, 2, 1, 0, 4, 250_000.0),
    ]


def test_group_label_is_stable_when_more_frequent_variant_is_added(spark):
    rows = [(1, "Zoë", 2), (2, "zoo", 1), (3, "zoe", 900)]
    words = create_local_df(spark, rows, "word_id long, word string, uses long")
    expected = [("Zoë", "Zoë", 2), ("zoe", "Zoë", 2), ("zoo", "zoo", 1)]
    assert rows_of(group_spelling_variants(words)) == expected
