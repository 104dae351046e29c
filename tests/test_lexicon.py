"""Tests for lexicon lookups, checked against a brute-force comparison of all term-word pairs."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tests.brute_force import find_similar_words
from tests.helpers import (
    list_table_files,
    in_order,
    get_physical_plan,
    rows_of,
    corrupt_files,
)
from tests.small_index import collection
from wordtide.functions.expressions import create_local_df
from wordtide.operators.trends import Search, trend
from wordtide.plans import word_list
from wordtide.plans.index import append_documents
from wordtide.plans.layout import SCHEMAS, WORDS, open_corpus
from wordtide.plans.lexicon import SUGGESTIONS, index_lexicon, suggest_spellings
from wordtide.tables import WORD_FORMS_TABLE, WORD_VARIANTS_TABLE


def make_terms_df(spark, *terms):
    return create_local_df(spark, [(term,) for term in terms], "term string")


def build_lexicon(store, words):
    word_list.import_word_list(
        store, create_local_df(store.spark, words, SCHEMAS[WORDS])
    )
    index_lexicon(store)


def test_suggestions_match_hand_computed_results(spark, store):
    words = [
        (1, "cat", 5),
        (2, "Cat", 9),
        (3, "act", 9),
        (4, "cát", 9),
        (5, "x" * 30, 1),
    ]
    with pytest.raises(FileNotFoundError, match="not been indexed"):
        suggest_spellings(store, make_terms_df(spark), store)
    build_lexicon(store, [*words, (6, "x" * 31, 1), (2_000_000, "cats", 99)])
    terms_df = make_terms_df(
        spark, "CAT", "CAT", "cat", "cats", None, "x" * 32, "x" * 5000, "dog"
    )
    assert rows_of(suggest_spellings(store, terms_df, store)) == [
        ("CAT", 1, "cat", 0, 2),
        ("CAT", 2, "Cat", 0, 1),
        ("CAT", 3, "act", 2, 4),
        ("CAT", 4, "cát", 1, 3),
        ("x" * 32, 5, "x" * 30, 2, 1),
    ]
    assert rows_of(store.read("report_terms_without_suggestion")) == [
        ("dog",),
        ("x" * 5000,),
    ]


def test_finds_all_words_within_two_edits_without_cross_join(spark, store, either_join):
    rng = random.Random(0)
    strings = {"".join(rng.choices("abAé😀İΣ", k=rng.randrange(8))) for _ in range(900)}
    words = [
        (word_id, word, rng.randrange(3))
        for word_id, word in enumerate(sorted(strings)[::2])
    ]
    build_lexicon(store, words)
    with patch.object(store, "replace", wraps=store.replace) as replace_spy:
        suggestions_df = suggest_spellings(store, make_terms_df(spark, *strings), store)
    assert rows_of(suggestions_df) == in_order(find_similar_words(strings, words))
    plan = get_physical_plan(replace_spy.call_args_list[0].args[0][SUGGESTIONS])
    assert "levenshtein" in plan and not re.search("Cartesian|NestedLoop", plan)


def test_lexicon_updates_on_append_and_searches_prune_files(
    spark, index, store, tmp_path
):
    index_lexicon(index)
    append_documents(index, collection(spark, tmp_path, ["d5\tTHE hats"], []))
    assert len(index.paths(WORD_VARIANTS_TABLE)) == 2
    suggestions_df = suggest_spellings(index, make_terms_df(spark, "hatss"), store)
    assert rows_of(suggestions_df, "word", "distance") == [
        ("cat's", 2),
        ("hat", 2),
        ("hats", 1),
    ]

    matches = (
        index.read(WORD_FORMS_TABLE, with_file=True)
        .where("lowercase = 'the'")
        .collect()
    )
    required_files = {row[-1] for row in matches}
    corrupt_files(
        file
        for file in list_table_files(index, WORD_FORMS_TABLE)
        if file.name not in required_files
    )
    rates_df = trend(open_corpus(index), [Search("tHe", "lowercase")], [])
    assert rows_of(rates_df, "hits") == [(4,)]


def test_variants_are_never_broadcast(spark, store):
    words = [(1, "station", 5), (2, "nation", 9)]
    terms = ["stations", "notion", "rotation"]
    build_lexicon(store, words)
    with patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        suggestions_df = suggest_spellings(store, make_terms_df(spark, *terms), store)
    assert rows_of(suggestions_df) == in_order(find_similar_words(set(terms), words))
    assert not [
        call
        for call in broadcast_spy.call_args_list
        if "variant" in call.args[0].columns
    ]
