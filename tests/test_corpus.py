"""Searches and studies match on raw texts and on an index, even with a truncated vocabulary."""

import pytest

from tests.helpers import assert_same_rows, get_physical_plan, rows_of, make_corpus
from wordtide.operators.text_corpus import TextCorpus
from wordtide.operators.trends import Search, top_documents, trend, wildcard_search
from wordtide.plans.index import build_index
from wordtide.plans.layout import IndexSettings, open_corpus
from wordtide.queries.archive import YEAR, Archive
from wordtide.studies import change, composition, phrases, words

MAX_WORDS = 12
NGRAM_LEVELS = (1, 2, 3)
SEARCHES = [
    Search("the tests", "stem"),
    Search("TEST", "lowercase", also=("Test", "no no")),
    Search("alpha"),
    Search("3.50", "stem"),
]

CORPUS_QUERIES = {
    "counts": lambda corpus: corpus.counts(NGRAM_LEVELS, "filename", "nwords"),
    "trend": lambda corpus: trend(corpus, SEARCHES, ["genre", YEAR]),
    "limits": lambda corpus: corpus.where(
        "genre", lambda genre: genre >= "n"
    ).word_uses("series"),
    "top documents": lambda corpus: top_documents(corpus, Search("the"), "series", 3),
    "wildcard": lambda corpus: wildcard_search(corpus, "* test *", "stem"),
    "cube": lambda corpus: composition.corpus_size_cube(
        corpus, "series", YEAR, "genre", "speaker"
    ),
    "year table": lambda corpus: phrases.build_ngram_year_table(
        corpus, YEAR, NGRAM_LEVELS
    ),
    "completions": lambda corpus: phrases.phrase_completions(corpus, NGRAM_LEVELS[1:]),
    "growth": lambda corpus: phrases.vocabulary_growth(corpus, YEAR, NGRAM_LEVELS),
    "keywords": words.document_keywords,
    "errors": lambda corpus: change.trend_standard_errors(corpus, YEAR),
    "contexts": lambda corpus: change.word_context_shift(corpus, YEAR),
}


@pytest.fixture(scope="module")
def corpora(spark, archives):
    archive = Archive(spark, archives["odd"])
    store = archive.new_store()
    build_index(
        store,
        archive.collection(),
        IndexSettings(levels=NGRAM_LEVELS, max_words=MAX_WORDS),
    )
    records_df = archive.records(YEAR, "series", "genre", "speaker")
    return TextCorpus.from_texts(
        archive.texts(), records_df, max_words=MAX_WORDS
    ), open_corpus(store)


@pytest.mark.parametrize("question", CORPUS_QUERIES)
def test_text_and_index_results_match(corpora, question):
    text_rows, index_rows = (
        CORPUS_QUERIES[question](corpus).collect() for corpus in corpora
    )
    assert text_rows
    assert_same_rows(text_rows, index_rows)


def test_search_without_materialized_tokens_tokenizes_once(spark, archives):
    corpus = Archive(spark, archives["odd"]).searched(YEAR)
    plan = get_physical_plan(
        trend(corpus, [Search("put to the test"), Search("test")], [YEAR])
    )
    assert plan.count("regexp_extract_all") == 1 and "ExistingRDD" not in plan


@pytest.mark.parametrize("keep_tokens", [True, False])
def test_out_of_vocabulary_words_are_not_counted(spark, either_join, keep_tokens):
    rows = [("a b rare a b", 2000), ("a", 2000), ("odd", 2001), (None, 2002)]
    corpus = make_corpus(spark, rows, max_words=2, keep_tokens=keep_tokens)
    assert rows_of(corpus.lengths("year")) == [(2000, 2, 5), (2001, 1, 0), (2002, 1, 0)]
    rates_df = trend(corpus, [Search("a b"), Search("b a"), Search("rare")], [])
    assert rows_of(rates_df, "phrase", "hits") == [("a b", 2), ("b a", 0), ("rare", 0)]


def test_custom_token_pattern_applies_to_texts_and_searches(spark):
    corpus = make_corpus(spark, [("#a, #b c #a #b", 2000)], mode=r"pattern:#\w+")
    assert rows_of(trend(corpus, [Search("#a and #b")], []), "nwords", "hits") == [
        (4, 2)
    ]


def test_rejects_invalid_searches(spark):
    corpus = make_corpus(spark, [("a", 2000)])
    with pytest.raises(ValueError, match="no tokens"):
        trend(corpus, [Search(" ")], ["year"])
    with pytest.raises(ValueError, match="no field 'decade'"):
        trend(corpus, [Search("a")], ["decade"])
    with pytest.raises(ValueError, match="Unknown collation"):
        Search("a", "phonetic")
