"""Point lookups and small updates stay cheap on a large index.

Files that a job should prune are corrupted first, so that reading one fails the test.
"""

import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod

from tests.helpers import (
    list_table_files,
    get_physical_plan,
    rows_of,
    corrupt_files,
    make_texts_df,
)
from tests.small_index import collection, collect_tables, violations
from wordtide.fields import Field
from wordtide.functions.expressions import create_local_df
from wordtide.operators.documents import tokenize_documents
from wordtide.operators.lookup import BROADCAST_SETTING
from wordtide.plans import keys, maintenance, metadata, word_list
from wordtide.plans.deliveries import waiting_texts
from wordtide.plans.documents import get_document_states, look_up_documents
from wordtide.plans.index import Collection, append_documents, build_index
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import IndexSettings, open_corpus
from wordtide.runtime import session_settings
from wordtide.sources.buckets import BUCKETS_SETTING
from wordtide.sources.store import Store
from wordtide.tables import (
    CATALOG_TABLE,
    DOC_LENGTHS_TABLE,
    REGISTRY_TABLE,
    WAITING_TEXTS_TABLE,
    get_bucket_key,
)

BUCKETS = 32
NUM_DOCUMENTS = 3200
FIELDS = [Field("genre", unique=False)]


def names(spark, *filenames):
    return create_local_df(spark, [(name,) for name in filenames], "filename string")


def make_collection(spark, texts, catalog_filenames):
    records_df = make_texts_df(spark, *((name, "new") for name in catalog_filenames))
    records_df = records_df.withColumnRenamed("text", "genre")
    return Collection.from_tables(make_texts_df(spark, *texts), records_df, FIELDS)


def corrupt_other_buckets(store, filenames, doc_ids):
    def get_bucket_ids(values, data_type):
        keys_df = create_local_df(
            store.spark, [(value,) for value in values], f"key {data_type}"
        )
        return {
            bucket
            for (bucket,) in keys_df.select(pmod(F.hash("key"), BUCKETS)).collect()
        }

    needed_buckets = {
        "filename": get_bucket_ids(filenames, "string"),
        "doc_id": get_bucket_ids(doc_ids, "bigint"),
    }
    for table in store.tables:
        key, files = get_bucket_key(table, store.read(table).columns), list_table_files(
            store, table
        )
        if key:
            assert len(files) == BUCKETS
            corrupt_files(
                f
                for f in files
                if int(re.search(r"_(\d+)\.", f.name)[1]) not in needed_buckets[key]
            )
    corrupt_files(list_table_files(store, "ngrams_1"))


def count_rows_written(store, previous_store):
    """Return the row count per table of the files added since ``previous_store``."""
    return {
        table: sum(pq.read_metadata(file).num_rows for file in new_files)
        for table in store.tables
        if (
            new_files := {*list_table_files(store, table)}
            - {*list_table_files(previous_store, table)}
        )
    }


def lookup_document_words(store, *filenames):
    result_df = look_up_documents(store.reopen(), names(store.spark, *filenames))
    return rows_of(result_df, "filename", "status", "word", "uses")


@pytest.fixture(scope="module")
def large_original(spark, tmp_path_factory):
    """Index documents d0, d1, ... with ids from 1, plus 400 pending texts with no catalog record."""
    line_no = col("line_no")
    df = spark.range(NUM_DOCUMENTS + 400).toDF("line_no")
    df = df.withColumn("filename", concat(lit("d"), line_no))
    texts_df = df.withColumn("text", concat(lit("the the "), line_no % 10))
    records_df = df.where(line_no < NUM_DOCUMENTS).withColumn(
        "genre", lit(["old", "plain"])
    )
    store = Store(spark, str(tmp_path_factory.mktemp("large") / "index"))
    with session_settings(spark, {BUCKETS_SETTING: BUCKETS}):
        source = Collection.from_tables(texts_df, records_df, FIELDS)
        build_index(store, source, IndexSettings(levels=(1,)))
    return store


@pytest.fixture
def large(spark, large_original, tmp_path):
    with session_settings(spark, {BUCKETS_SETTING: BUCKETS}):
        yield Store(
            spark, shutil.copytree(large_original.folder, str(tmp_path / "large"))
        )


def test_lookup_distinguishes_all_document_states(spark, index, either_join):
    maintenance.withdraw_documents(index, names(spark, "d1"))
    filenames_df = names(
        spark, "d1", "d2", "d2", "d3", "d4", "d5", "D2", "d2 ", "it's ${x}\\", None
    )
    assert rows_of(get_document_states(index, filenames_df, "author")) == [
        ("D2", "unknown", None, None, 0),
        ("d1", "no_record", 1, None, 0),
        ("d2", "finished", 2, "Ada", 3),
        ("d2 ", "unknown", None, None, 0),
        ("d3", "finished", 3, "Bo", 0),
        ("d4", "unknown", None, None, 0),
        ("d5", "no_text", 4, None, 0),
        ("it's ${x}\\", "unknown", None, None, 0),
    ]
    assert lookup_document_words(index, "d1", "d3", "it's ${x}\\") == [
        ("d1", "no_record", None, 0),
        ("d3", "finished", None, 0),
        ("it's ${x}\\", "unknown", None, 0),
    ]


def test_point_lookup_reads_one_bucket_per_table(large):
    corrupt_other_buckets(large, ["d17"], [18])
    assert lookup_document_words(large, "d17") == [
        ("d17", "finished", "7", 1),
        ("d17", "finished", "the", 2),
    ]


def test_withdrawal_reads_and_rewrites_only_affected_buckets(spark, large):
    corrupt_other_buckets(large, ["d17"], [18])
    previous_store = large.reopen()
    maintenance.withdraw_documents(large, names(spark, "d17"))
    assert lookup_document_words(large, "d17") == [("d17", "no_record", None, 0)]
    rows_written = count_rows_written(large, previous_store)
    assert rows_written.keys() >= {
        CATALOG_TABLE,
        "encoded_catalog",
        "bridge_genre",
        DOC_LENGTHS_TABLE,
    }
    assert max(rows_written.values()) < 3 * NUM_DOCUMENTS / BUCKETS


def test_small_append_prunes_buckets_and_writes_only_its_own_rows(spark, large):
    pending_filename = f"d{NUM_DOCUMENTS + 3}"
    corrupt_other_buckets(
        large,
        ["d5", "new", "early", pending_filename],
        [NUM_DOCUMENTS + 1, NUM_DOCUMENTS + 2],
    )
    previous_store = large.reopen()
    texts = [("d5", "ignored"), ("new", "the"), ("early", "the")]
    append_documents(large, make_collection(spark, texts, ["new", pending_filename]))
    assert lookup_document_words(large, "new", pending_filename) == [
        (pending_filename, "finished", "3", 1),
        (pending_filename, "finished", "the", 2),
        ("new", "finished", "the", 1),
    ]
    rows_written = count_rows_written(large, previous_store)
    assert (
        rows_written.pop("words"),
        rows_written[WAITING_TEXTS_TABLE],
        max(rows_written.values()),
    ) == (11, 1, 3)


def test_bulk_lookup_does_not_shuffle_registry(spark, large):
    append_documents(large, make_collection(spark, [], ["d9000"]))
    keys_df = spark.range(0, 10_000, 2).select(concat(lit("d"), "id").alias("filename"))
    no_broadcast = dict.fromkeys(
        [BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"], "-1"
    )
    with session_settings(spark, no_broadcast):
        matched_df = LookupKeys(large, keys_df, "filename").rows_in(REGISTRY_TABLE)
        registry_plan = re.search(
            r"SortMergeJoin.*?Scan parquet", get_physical_plan(matched_df), re.DOTALL
        )[0]
        assert "Exchange" not in registry_plan and len(large.paths(REGISTRY_TABLE)) == 2
        assert matched_df.count() == NUM_DOCUMENTS / 2 + 1


def test_table_is_rewritten_when_replaced_files_exceed_limit(
    spark, index, tmp_path, monkeypatch
):
    append_documents(index, collection(spark, tmp_path, ["d5\tcat hat"], []))
    monkeypatch.setattr(keys, "MAX_REPLACED_FILES", 1)
    maintenance.withdraw_documents(index, names(spark, "d1"))
    assert len(index.replaced_files(DOC_LENGTHS_TABLE)) == 1
    maintenance.withdraw_documents(index, names(spark, "d3"))
    assert (
        index.replaced_files(DOC_LENGTHS_TABLE),
        len(index.paths(DOC_LENGTHS_TABLE)),
    ) == ([], 1)
    assert rows_of(open_corpus(index).documents("filename", "nwords")) == [
        ("d2", 3),
        ("d5", 2),
    ]
    assert violations(index) == {}


def test_pending_text_is_superseded_and_counted_after_metadata_reload(
    spark, index, tmp_path
):
    for _ in range(2):
        append_documents(
            index, collection(spark, tmp_path, ["d4\that hat", "d7\tcat"], [])
        )
    assert index.read(WAITING_TEXTS_TABLE).count() == 3

    source = collection(spark, tmp_path, [], ['{"filename":"d4"}'])
    metadata.prepare_metadata(index, source.catalog)
    append_documents(index, source)
    assert lookup_document_words(index, "d4") == [("d4", "finished", "hat", 2)]
    maintenance.compact_index(index)
    assert (
        rows_of(index.read(WAITING_TEXTS_TABLE))
        == rows_of(waiting_texts(index))
        == [("d7", ["cat"], 2)]
    )


def test_detects_token_changes_without_original_text(spark, index):
    texts = [
        ("d1", "The  cat sat .\nThe cat ran."),
        ("d2", "hat cat's the"),
        ("d3", "cat"),
    ]
    revised_df = maintenance.find_revised_documents(
        index, make_texts_df(spark, *texts, ("d5", "cat"))
    )
    assert rows_of(revised_df, "filename") == [("d2",), ("d3",)]

    maintenance.revise_documents(index, make_texts_df(spark, *texts, ("d2", "")))
    assert rows_of(index.read(CATALOG_TABLE), "filename", "nwords")[1:3] == [
        ("d2", None),
        ("d3", 1),
    ]
    snapshot = collect_tables(index)
    maintenance.revise_documents(index, make_texts_df(spark, *texts, ("d2", "")))
    assert collect_tables(index) == snapshot and violations(index) == {}
