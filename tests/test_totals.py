"""Test that materialized totals match per-document counts and that searches use them automatically."""

import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import (
    assert_same_rows,
    list_table_files,
    in_order,
    rows_of,
    corrupt_files,
    stopped_before_writing,
    make_texts_df,
)
from tests.small_index import RECORDS, TEXTS, collection, collect_tables
from wordtide.functions.expressions import create_local_df
from wordtide.operators.trends import Search, trend
from wordtide.plans import encoding, maintenance, metadata, totals
from wordtide.plans.index import append_documents
from wordtide.plans.layout import (
    CATALOG_TABLE,
    DOCUMENT_WORDS_TABLE,
    DOC_LENGTHS_TABLE,
    PERIOD_TOTALS,
    WORD_TOTALS,
    open_corpus,
    read_counts,
    read_totals,
)
from wordtide.plans.searches import run_saved_searches

TIME_MEASURES = ["date_year", "date_month_year"]
SEARCH_SCHEMA = (
    "search_id long, phrase string, time_measure string, words_collation string, "
    "smoothing_span int, author string"
)
UNFILTERED_SEARCHES = [
    (1, "cat", "date_year", None, 0, None),
    (2, "THE", "date_year", "Case_Insensitive", 30, None),
    (3, "absent", "date_month_year", None, None, None),
]


@pytest.fixture
def kept(index):
    totals.keep_totals(index, TIME_MEASURES)
    return index


def assert_totals_match(store):
    store = store.reopen()
    records = {record.doc_id: record for record in store.read(CATALOG_TABLE).collect()}
    term_freqs = Counter()
    doc_freqs = Counter()
    token_counts = Counter()
    for row in read_counts(store)[1].collect():
        for period in ((field, records[row.doc_id][field]) for field in TIME_MEASURES):
            term_freqs[*period, row.w1] += row.uses
            doc_freqs[*period, row.w1] += 1
            token_counts[period] += row.uses
    doc_counts = Counter(
        (field, record[field]) for record in records.values() for field in TIME_MEASURES
    )
    stored_totals = read_totals(store)
    assert rows_of(stored_totals.words()) == in_order(
        (*key, term_freqs[key], doc_freqs[key]) for key in term_freqs
    )
    assert rows_of(stored_totals.periods()) == in_order(
        (*key, doc_counts[key], token_counts[key]) for key in doc_counts
    )


def test_totals_stay_consistent_across_appends_deletes_failures_and_retries(
    spark, kept, tmp_path
):
    # A new document (d6), the text for an existing record (d5), and the record for a pending text (d4).
    texts = ["d6\tdog cat", "d5\tcat cat"]
    records = ['{"filename":"d6","date":"2000-3"}', '{"filename":"d4","date":1970}']
    with stopped_before_writing(PERIOD_TOTALS):
        append_documents(kept.reopen(), collection(spark, tmp_path, texts, records))
    assert kept.reopen().version == kept.version

    initial_paths = kept.paths(WORD_TOTALS)
    for _ in range(2):
        append_documents(kept, collection(spark, tmp_path, texts, records))
        assert_totals_match(kept)
    for _ in range(2):
        maintenance.withdraw_documents(
            kept, make_texts_df(spark, ("d2", ""), ("d4", ""))
        )
    assert_totals_match(kept)
    assert kept.paths(WORD_TOTALS)[:1] == initial_paths
    assert read_totals(kept).rates().where("bucket = 1970").isEmpty()


def test_totals_stay_consistent_across_encoding_revisions_and_reloads(
    spark, kept, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "MAX_PARTS", 2)
    encoding.encode_texts(kept, make_texts_df(spark, ("d5", "hat hat")))
    assert_totals_match(kept)
    maintenance.revise_documents(kept, make_texts_df(spark, ("d1", "the hat")))
    assert_totals_match(kept)
    assert len(kept.paths(WORD_TOTALS)) == 1

    updated_collection = collection(
        spark, tmp_path, TEXTS, ['{"filename":"d2","date":1}', *RECORDS]
    )
    metadata.prepare_metadata(kept, updated_collection.catalog)
    assert read_totals(kept) is None
    metadata.load_metadata(kept)
    assert_totals_match(kept)
    with pytest.raises(
        ValueError, match="only under these fields: date_month_year, date_year"
    ):
        totals.keep_totals(kept, ["author"])


def test_correcting_record_moves_word_counts_to_new_period(spark, kept, tmp_path):
    corrected_record = '{"filename":"d1","date":1970,"author":"Cy","genre":["poem"]}'
    catalog = collection(
        spark, tmp_path, [], [corrected_record, *RECORDS, '{"filename":"new"}']
    ).catalog
    maintenance.correct_records(kept, catalog.rows)
    assert_totals_match(kept)
    group_cols = ["author", "genre", "date_year"]
    rates_df = trend(open_corpus(kept), [Search("cat")], group_cols)
    assert rows_of(rates_df.where("hits > 0"), *group_cols) == [("Cy", "poem", 1970)]
    assert rows_of(kept.read("dictionary_author"), "value_id", "uses")[::3] == [
        (1, 1),
        (4, 1),
    ]
    snapshot = collect_tables(kept)
    maintenance.correct_records(kept, catalog.rows)
    assert collect_tables(kept) == snapshot


def test_unfiltered_searches_do_not_scan_per_document_tables(spark, kept, built, store):
    for table in (
        "ngrams_1",
        DOCUMENT_WORDS_TABLE,
        DOC_LENGTHS_TABLE,
        CATALOG_TABLE,
        "encoded_catalog",
    ):
        corrupt_files(list_table_files(kept, table))
    searches = [Search("cat"), Search("absent"), Search("HAT", "lowercase")]
    trend_dfs = [
        trend(open_corpus(index), searches, ["date_year"]) for index in (kept, built)
    ]
    assert trend_dfs[0].dtypes == trend_dfs[1].dtypes
    assert_same_rows(*map(rows_of, trend_dfs))
    searches_df = create_local_df(spark, UNFILTERED_SEARCHES, SEARCH_SCHEMA)
    assert_same_rows(
        *(
            rows_of(run_saved_searches(index, searches_df, store))
            for index in (kept, built)
        )
    )


def test_grouped_totals_require_single_valued_categories_and_time_field(index):
    with pytest.raises(ValueError, match="only by these fields: author"):
        totals.keep_totals(index, TIME_MEASURES, ["genre"])
    with pytest.raises(ValueError, match="need a time field"):
        totals.keep_totals(index, [], ["author"])
