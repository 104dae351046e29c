"""Tests for the streaming jobs across micro-batch boundaries, restarts and replays."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of, stopped_before_writing, make_texts_df
from tests.small_index import write_lines
from wordtide.fields import Field
from wordtide.functions.expressions import create_local_df
from wordtide.operators.trends import Search, trend
from wordtide.plans.layout import (
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    REGISTRY_TABLE,
    SCHEMAS,
    WORDS,
    IndexSettings,
    open_corpus,
)
from wordtide.streaming.index import stream_searchable_index
from wordtide.streaming.ingest import ingest_catalogued_texts

TEXTS_SCHEMA = "line_no bigint, filename string, text string"


@pytest.fixture
def store(spark, store):
    tables = {
        WORDS: [(1, "a", 0), (2, "b", 0)],
        REGISTRY_TABLE: [(1, "d1"), (2, "d2"), (3, "d3"), (7, "done")],
        FINISHED_KEYS_TABLE: [("done", "earlier")],
    }
    store.replace(
        {
            name: create_local_df(spark, rows, SCHEMAS[name])
            for name, rows in tables.items()
        }
    )
    IndexSettings(levels=(1,)).apply_to(store)
    return store


def test_indexes_raw_lines_in_either_arrival_order_across_restart(
    spark, store, tmp_path
):
    def write_input(stream, name, *lines):
        (tmp_path / stream).mkdir(exist_ok=True)
        write_lines(tmp_path / stream / name, lines)

    def run_stream():
        paths = (f"{tmp_path}/texts", f"{tmp_path}/records")
        stream_searchable_index(store.reopen(), *paths, [Field("series")])
        trend_df = trend(open_corpus(store.reopen()), [Search("a")], ["series"])
        return rows_of(trend_df, "series", "nwords", "hits")

    write_input("texts", "1 [é]%20.txt", "early\ta b ?", "early\tb", "no tab")
    write_input("records", "1", '{"filename":"late","series":"L"}', "{cut")
    assert run_stream() == [("L", 0, 0)]

    write_input("texts", "2", "late\ta a", "early\tb b b")
    write_input(
        "records",
        "2",
        '{"filename":"early","series":"E"}',
        '{"filename":"late","series":"X"}',
    )
    with stopped_before_writing("encoded_catalog"):
        run_stream()
    assert run_stream() == run_stream() == [("E", 2, 1), ("L", 2, 2)]
    store = store.reopen()
    assert rows_of(store.read(REGISTRY_TABLE))[-2:] == [(8, "late"), (9, "early")]
    assert rows_of(store.read("report_streamed_text_lines"), "status") == [("no_tab",)]
    assert rows_of(store.read("report_streamed_catalog_lines"), "status") == [
        ("bad_json",)
    ]


def test_state_store_buffers_unmatched_texts_and_changelog_is_incremental(
    spark, store, tmp_path
):
    def write_input(folder, first_line, *rows):
        df = make_texts_df(spark, *rows, first_line=first_line)
        df.write.mode("append").parquet(f"{tmp_path}/{folder}")

    def run_stream():
        ingest_catalogued_texts(
            store.reopen(), f"{tmp_path}/texts", f"{tmp_path}/records"
        )
        lengths_df = (
            store.reopen()
            .read(REGISTRY_TABLE)
            .join(store.reopen().read(DOC_LENGTHS_TABLE), "doc_id")
        )
        return rows_of(lengths_df, "filename", "nwords")

    def get_changelog_bytes(version):
        return sum(
            file.stat().st_size for file in tmp_path.rglob(f"{version}.changelog")
        )

    unmatched_texts = [(f"never catalogued {i}", "a") for i in range(5000)]
    write_input(
        "texts",
        1,
        ("early", None),
        ("early", "a b a"),
        ("early", "b"),
        ("both", "a"),
        *unmatched_texts,
    )
    write_input("records", 1, ("late", ""), ("both", ""), ("both", ""), (None, ""))
    assert run_stream() == [("both", 1)]

    write_input("texts", 6000, ("late", "a a"), ("early", "b b"), ("both", "b b b b"))
    write_input("records", 5, ("early", ""), ("late", ""))
    with stopped_before_writing(FINISHED_KEYS_TABLE):
        run_stream()
    assert run_stream() == [("both", 1), ("early", 3), ("late", 2)]
    assert 0 < get_changelog_bytes(2) < get_changelog_bytes(1) / 20
