"""Tests for hidden catalog keys stored as variants: types, high cardinality and index updates."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, to_json

from tests.helpers import rows_of, make_texts_df
from tests.small_index import write_lines
from wordtide.fields import HIDDEN, Field
from wordtide.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF, json_type
from wordtide.plans import maintenance
from wordtide.plans.index import Collection, append_documents
from wordtide.plans.layout import CATALOG_TABLE
from wordtide.plans.sparse import read_hidden_values, load_sparse_catalog
from wordtide.sources.catalog import read_catalog
from wordtide.sources.lines import ReadResult


@pytest.fixture
def catalog(spark, tmp_path):
    return lambda *lines: read_catalog(spark, write_lines(tmp_path / "catalog", lines))


def values(store, key=None):
    return rows_of(
        read_hidden_values(store.reopen(), key), "doc_id", "key", to_json("value")
    )


def test_hidden_values_round_trip_with_json_types(spark, store, catalog):
    cases = {
        "reel": ('"7"', "string"),
        "Reel": ("12345678901234567890.5", "number"),
        "": ("null", "null"),
        "a.b`[0]": ("false", "boolean"),
        "hidden_2": ('[1,"1",[null],{"x:":":y"}]', "array"),
        "deep": ('{"a":{"b":[1.5,"é\\n"]}}', "object"),
    }
    members = ",".join(f"{json.dumps(key)}:{text}" for key, (text, _) in cases.items())
    duplicate_keys_line = (
        '{"filename":"d2","reel":1,"reel":{"a":[{"b":1,"b":2}],"c":0,"c":3}}'
    )
    raw_catalog = catalog(
        f'{{"filename":"d1","hidden":"x",{members}}}', duplicate_keys_line, "{cut"
    )
    load_sparse_catalog(
        store, raw_catalog, [Field("hidden"), Field("reel", HIDDEN, "integer")]
    )

    first_doc_df = read_hidden_values(store.reopen()).where("doc_id = 1")
    actual = rows_of(first_doc_df, "key", to_json("value"), json_type(col("value")))
    assert actual == sorted((key, *case) for key, case in cases.items())
    assert values(store, "reel") == [
        (1, "reel", '"7"'),
        (2, "reel", '{"a":[{"b":2}],"c":3}'),
    ]
    assert rows_of(store.read("report_bad_catalog_lines"), "line") == [("{cut",)]
    assert [spark.conf.get(name) for name in ALLOW_DUPLICATE_KEYS_CONF] == ["false"]


def test_high_cardinality_keys_add_no_columns_or_manifest_entries(
    store, catalog, tmp_path
):
    sparse_fields = ({f"k{n}.{k}": k for k in range(100)} for n in range(1000))
    records = (
        {"filename": f"d{n}", "kind": "x", **fields}
        for n, fields in enumerate(sparse_fields)
    )
    load_sparse_catalog(store, catalog(*map(json.dumps, records)))
    assert {*store.read(CATALOG_TABLE).columns} == {
        "doc_id",
        "filename",
        "kind",
        "nwords",
    }
    assert (
        max(file.stat().st_size for file in tmp_path.glob("index/manifests/*")) < 10_000
    )
    totals_df = read_hidden_values(store).agg(
        count_distinct("key"), F.sum(col("value").cast("int"))
    )
    assert rows_of(totals_df) == [(100_000, 1000 * sum(range(100)))]
    assert values(store, "k41.7") == [(42, "k41.7", "7")]


def test_hidden_values_reflect_appends_updates_and_deletes(
    spark, store, catalog, built
):
    load_sparse_catalog(
        store, catalog('{"filename":"d1","a":1}', '{"filename":"d2","a":2}'), []
    )
    updates = catalog('{"filename":"d3","new":[3]}', '{"filename":"d1","a":"1"}')
    append_documents(
        store,
        Collection(lambda: ReadResult(make_texts_df(spark)), lambda: updates, None),
    )
    maintenance.correct_records(store, updates.rows)
    maintenance.withdraw_documents(store, make_texts_df(spark, ("d2", "")))
    assert values(store) == [(1, "a", '"1"'), (3, "new", "[3]")]
    with pytest.raises(ValueError, match="no sparse field"):
        read_hidden_values(built)
