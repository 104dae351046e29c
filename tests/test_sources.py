"""Tests for the file readers, file writers and index store, using real files."""

import json
import tracemalloc

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.helpers import SimulatedJobFailure, rows_of
from tests.odd_archive import EDGE_CASE_NAMES, TEXT_FILES
from wordtide.fields import TIME, Field, expand_derived_fields, check_name_collisions
from wordtide.functions.dates import MONTH_OF_YEAR, YEAR
from wordtide.functions.expressions import create_local_df
from wordtide.sources import trees
from wordtide.sources.catalog import (
    read_catalog,
    read_field_descriptions,
    write_catalog_json,
    write_field_descriptions,
)
from wordtide.sources.lines import read_lines
from wordtide.sources.store import TSV
from wordtide.sources.texts import read_text_directory, read_text_lines
from wordtide.sources.tsv import read_headerless_tsv, read_tsv, write_headerless_tsv


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(900)]
    for name, chunk in {
        "a": lines[:100],
        "b": lines[100:700],
        "c": lines[700:],
    }.items():
        (tmp_path / name).write_text("\n".join(chunk))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.select(spark_partition_id()).distinct().count() > 10
        assert [row.line for row in lines_df.orderBy("line_no").collect()] == lines
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_text_lines_splits_on_first_tab_and_reports_malformed_lines(
    spark, tmp_path
):
    # The invalid UTF-8 bytes are synthetic test data.
    (tmp_path / "input").write_bytes(b"notab\na\tx\ry\tz\nb\t\xff\xfe\n\xc3\tc\n\n")
    texts = read_text_lines(spark, str(tmp_path / "input"))
    assert rows_of(texts.rows, "filename", "text") == [
        ("a", "x y\tz"),
        ("b", "BADDATA"),
    ]
    assert rows_of(texts.faults, "status", "line") == [
        ("bad_key", b"\xc3\tc"),
        ("bad_text", b"b\t\xff\xfe"),
        ("no_tab", b""),
        ("no_tab", b"notab"),
    ]


def test_directory_tree_matches_packed_parquet_table(spark, tmp_path, archives):
    root = tmp_path / "raw texts é"
    for name, content in TEXT_FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    tree = read_text_directory(spark, str(root))
    packed = read_text_directory(spark, f"{archives['odd']}/text_files.parquet")
    assert rows_of(tree.rows) == rows_of(packed.rows)
    assert rows_of(tree.faults) == [("k3.txt", "bad_text")]


def test_converts_tsv_with_headers_to_json_lines(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('filename\tshelf\tplays\nd1\t"A\t1\textra\nd2\n')
    (tmp_path / "b.tsv").write_text("filename\tplays\tshelf\nd3\t\tB\n")
    write_catalog_json(read_tsv(spark, f"{tmp_path}/*.tsv"), f"{tmp_path}/json")
    json_rows = spark.read.text(f"{tmp_path}/json").orderBy("value").collect()
    assert [json.loads(row.value) for row in json_rows] == [
        {"filename": "d1", "shelf": '"A', "plays": "1"},
        {"filename": "d2"},
        {"filename": "d3", "plays": "", "shelf": "B"},
    ]
    assert read_catalog(spark, f"{tmp_path}/json").faults.isEmpty()


def test_read_tsv_preserves_carriage_return_unless_crlf_is_set(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"filename\tshelf\r\nd1\tA\r\n")
    headers = [
        read_tsv(spark, str(tmp_path), crlf=crlf).first().header
        for crlf in (False, True)
    ]
    assert headers == [["filename", "shelf\r"], ["filename", "shelf"]]


def test_headerless_tsv_round_trips_special_characters(spark, tmp_path):
    words = [
        *EDGE_CASE_NAMES,
        "\t",
        "\\",
        "\\\\t",
        "\\\t",
        "\r",
        "\\N",
        "\x00",
        "end\\",
    ]
    schema = "id bigint, word string"
    rows = list(enumerate(words))
    write_headerless_tsv(create_local_df(spark, rows, schema), f"{tmp_path}/list")
    assert rows_of(read_headerless_tsv(spark, f"{tmp_path}/list", schema)) == rows


def test_unescaped_word_list_is_read_verbatim(spark, tmp_path):
    (tmp_path / "list").write_text('1\t\t\t9\n2\t\\t\t8\n3\t"\t7\n')
    words = read_headerless_tsv(
        spark, f"{tmp_path}/list", "id int, word string, n int", False
    )
    assert rows_of(words) == [(1, "\t", 9), (2, "\\t", 8), (3, '"', 7)]


@pytest.mark.parametrize("line", ["1", "1\t2\t3", "1\tx", "1\t", "1\t2.5", ""])
def test_malformed_tsv_line_raises(spark, tmp_path, line):
    (tmp_path / "shard").write_text(f"1\t2\n{line}\n")
    with pytest.raises(PySparkException, match="Not a TSV line"):
        read_headerless_tsv(spark, f"{tmp_path}/shard", "a bigint, b bigint").collect()


def test_field_descriptions_round_trip_and_are_never_overwritten(spark, tmp_path):
    fields = [
        Field("date", TIME, derived=(YEAR, MONTH_OF_YEAR)),
        Field("genre", unique=False, label="Génre"),
    ]
    path = f"{tmp_path}/fields.json"
    write_field_descriptions(spark, path, fields)
    with pytest.raises(FileExistsError):
        write_field_descriptions(spark, path, [])
    assert read_field_descriptions(spark, path) == fields
    assert [field.name for field in expand_derived_fields(fields)] == [
        "date_year",
        "date_month_year",
        "genre",
    ]


@pytest.mark.parametrize("name", ["Genre", "genre__id", "date_year", "nwords"])
def test_rejects_colliding_field_names(name):
    with pytest.raises(ValueError, match=name.lower()):
        check_name_collisions(
            [Field("genre"), Field("date", TIME, derived=(YEAR,)), Field(name)]
        )


def test_store_transaction_is_atomic(spark, store):
    store.replace({"a": spark.range(2)})
    with pytest.raises(SimulatedJobFailure), store.transaction():
        store.append({"a": spark.range(2, 4), "b": spark.range(1)})
        store.set("mark", 1)
        assert store.read("a").count() == 4
        assert store.reopen().read("a").count() == 2
        raise SimulatedJobFailure
    for view in (store, store.reopen()):
        assert (view.tables, view.get("mark"), view.read("a").count()) == (
            ["a"],
            None,
            2,
        )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.replace({"a": spark.range(2)}, TSV)
    store.append({"a": spark.range(2, 3)})
    reader = store.reopen()
    store.replace({"a": store.read("a").where("id > 0")})
    assert rows_of(reader.read("a")) == [(0,), (1,), (2,)]
    assert rows_of(store.reopen().read("a")) == [(1,), (2,)]
    assert sorted(store.unused_folders()) == sorted(
        f"file:{path}" for path in reader.paths("a")
    )


def test_commit_from_stale_writer_fails(store):
    stale_writer = store.reopen()
    store.set("winner", "first")
    with pytest.raises(FileExistsError):
        stale_writer.set("winner", "second")
    assert store.reopen().get("winner") == "first"


def test_reopen_loads_latest_version(store):
    for version in range(1, 20):
        store.set("mark", version)
        assert store.reopen().version == version


def test_flat_directory_is_listed_in_batches_with_bounded_memory(tmp_path, monkeypatch):
    for i in range(5000):
        (tmp_path / f"{i:0200}.txt").touch()
    monkeypatch.setattr(trees, "_PATHS_PER_BATCH", 100)
    root_batches = [pa.record_batch({"file_path": [""]})]
    tracemalloc.start()
    batch_sizes = [
        len(batch)
        for batch in trees._list_folders(tmp_path.as_uri(), ".txt", root_batches)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert batch_sizes == [100] * 50 and peak_bytes < 5000 * 200 / 5

    subtree_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    assert len({*trees.list_folder_entries(subtree_fs, "")}) == 5000
