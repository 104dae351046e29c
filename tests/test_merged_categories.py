"""Tests for category spellings that share one ID across loads, appends, searches and supplements."""

import shutil
from dataclasses import replace

import pytest

from tests.helpers import rows_of, make_texts_df
from tests.small_index import write_lines
from wordtide.fields import LENIENT_COLLATION, TIME, Field
from wordtide.functions.expressions import create_local_df
from wordtide.plans import maintenance, metadata, supplements
from wordtide.plans.index import Collection, append_documents, build_index
from wordtide.plans.layout import CATALOG_TABLE, IndexSettings, open_corpus
from wordtide.plans.searches import run_saved_searches
from wordtide.sources.store import Store
from wordtide.sources.tsv import read_tsv

FIELDS = [
    Field("year", TIME, "integer"),
    Field("who", collation=LENIENT_COLLATION),
    Field("tag", unique=False, collation=LENIENT_COLLATION),
]
NAME_VARIANTS = [
    "Zoë",
    "ZOE ",
    "zoe\u0308",
    "Zoë",
    " Zoe",
    "Zoe.",
    "",
    " ",
    None,
    "Straße",
    "STRASSE",
]


def source(spark, speakers, first=0):
    rows = [
        (n, f"d{n}", "hi", 2000, speaker, ["Pop", "pop"])
        for n, speaker in enumerate(speakers, first)
    ]
    schema = "line_no long, filename string, text string, year long, who string, tag array<string>"
    df = create_local_df(spark, rows, schema)
    return Collection.from_tables(df, df, FIELDS)


def labels(store):
    return rows_of(
        store.reopen().read("dictionary_who"), "value_id", "field_value", "uses"
    )


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("merged") / "index"))
    build_index(store, source(spark, NAME_VARIANTS), IndexSettings(levels=(1,)))
    return store.reopen()


@pytest.fixture
def merged(spark, original, tmp_path):
    return Store(spark, shutil.copytree(original.folder, str(tmp_path / "merged")))


def test_spelling_variants_share_id_and_catalog_keeps_raw_values(original):
    assert labels(original) == [
        (1, "Zoë", 4),
        (2, "", 2),
        (3, "STRASSE", 2),
        (4, " Zoe", 1),
        (5, "Zoe.", 1),
        (6, None, 1),
    ]
    assert [
        speaker for _, speaker in rows_of(original.read(CATALOG_TABLE), "doc_id", "who")
    ] == NAME_VARIANTS
    assert rows_of(open_corpus(original).lengths("tag")) == [("Pop", 11, 11)]


def test_filters_match_any_spelling_variant(spark, original, store, either_join):
    corpus = open_corpus(original)
    filtered_corpus = corpus.where("who", lambda speaker: speaker == "zóe  ")
    assert rows_of(filtered_corpus.lengths("who")) == [("Zoë", 4, 4)]
    speakers_df = create_local_df(
        spark, [("strasse",), ("Strasse",), ("ZOE.",), ("nobody",)], "who string"
    )
    assert rows_of(corpus.among("who", speakers_df).lengths()) == [(3, 3)]

    schema = (
        "search_id long, who string, tag string, phrase string, time_measure string, "
        "words_collation string, smoothing_span int"
    )
    filters = [("zoe", "POP"), ("ZOE", None), ("  ", None), ("zo", None), (None, None)]
    saved_searches = [
        (n, *values, "hi", "year", None, 0) for n, values in enumerate(filters)
    ]
    results_df = run_saved_searches(
        original, create_local_df(spark, saved_searches, schema), store
    )
    assert rows_of(results_df, "search_id", "hits") == [(0, 4), (1, 4), (2, 2), (4, 11)]


def test_ids_and_labels_are_stable_across_appends_and_withdrawals(spark, merged):
    append_documents(
        merged, source(spark, ["zoe"] * 5 + ["Åsa", "asa", "asa"], first=20)
    )
    maintenance.withdraw_documents(merged, make_texts_df(spark, ("d0", ""), ("d3", "")))
    assert labels(merged)[::6] == [(1, "Zoë", 7), (7, "asa", 3)]
    assert ("Zoë", 7, 7) in rows_of(open_corpus(merged).lengths("who"))

    exact_match_fields = [replace(field, collation=None) for field in FIELDS]
    with pytest.raises(ValueError, match="another collation"):
        metadata.prepare_metadata(
            merged, source(spark, NAME_VARIANTS).catalog, exact_match_fields
        )
    with pytest.raises(ValueError, match="no category"):
        replace(FIELDS[0], collation=LENIENT_COLLATION)


def test_supplement_join_key_matches_any_spelling_variant(spark, merged, tmp_path):
    tsv_path = write_lines(
        tmp_path / "towns", ["who\ttown", "zoe\tYork", "Zoë\tBath", "Al\tHull"]
    )
    supplements.import_tsv_supplement(merged, "towns", read_tsv(spark, tsv_path))
    assert rows_of(open_corpus(merged).lengths("town")) == [
        ("York", 4, 4),
        (None, 7, 7),
    ]
