"""Tests for the optimizations that limit an index's file sizes and shuffle volume."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import get_physical_plan, rows_of, make_texts_df
from wordtide.fields import Field
from wordtide.functions.expressions import create_local_df
from wordtide.operators import positions
from wordtide.operators.contexts import decode_contexts, with_contexts
from wordtide.operators.lookup import BROADCAST_SETTING
from wordtide.plans import deliveries
from wordtide.plans.documents import look_up_documents
from wordtide.plans.encoding import append_counts
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    DOCUMENT_COPIES,
    REGISTRY_TABLE,
    SCHEMAS,
    WORDS,
    IndexSettings,
    counts_table,
)
from wordtide.runtime import session_settings
from wordtide.sources import buckets
from wordtide.sources.store import PARQUET, TSV


def test_counts_compress_to_few_bits_per_row(spark, store, tmp_path):
    counts = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS doc_id", "7L AS w1", "1L AS uses"
    )
    store.append({counts_table(1): counts})
    [file] = tmp_path.glob("index/tables/*/*/*.parquet")
    assert file.stat().st_size < 50_000
    assert pq.read_table(file)["doc_id"].to_pylist() == list(range(200_000))
    assert rows_of(store.read(counts_table(1)).where("doc_id = 123456")) == [
        (123456, 7, 1)
    ]


@pytest.mark.parametrize("file_format", [PARQUET, TSV])
def test_document_sorted_copies_scale_file_count_with_input_size(
    spark, store, monkeypatch, file_format
):
    monkeypatch.setattr(buckets, "ROWS_PER_FILE", 60)
    words = [(1, "a", 1), (2, "b", 1), (2**40, "c", 1)]
    texts = [
        (doc_id, f"d{doc_id}", list("ab?cabca"[doc_id % 9 :]))
        for doc_id in range(-5, 300)
    ]
    texts += [(2**40, "large", ["a"]), (300, "empty", None)]
    IndexSettings(levels=(1,), positions=True).apply_to(store)
    store.replace({WORDS: create_local_df(spark, words, SCHEMAS[WORDS])})
    documents = create_local_df(
        spark, texts, "doc_id bigint, filename string, tokens array<string>"
    )
    append_counts(store, documents, file_format)
    for table, copy_table in DOCUMENT_COPIES.items():
        [folder], expected = store.paths(copy_table), rows_of(store.read(table))
        assert len(list(Path(folder).glob("*.parquet"))) > buckets.get_num_buckets(
            spark
        )
        assert rows_of(store.read(copy_table)) == expected
        single_doc_df = store.read(copy_table, by_key=True).where("doc_id = 18")
        assert rows_of(single_doc_df) == [row for row in expected if row[0] == 18]


def test_postings_to_sequences_scales_partitions_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(positions, "_POSTINGS_PER_PART", 50)
    columns = "id % 300 AS doc_id", "id AS w1", "array(int(id div 300) + 1, 3) AS gaps"
    documents = positions.postings_to_sequences(spark.range(600).selectExpr(*columns))
    assert "Aggregate" not in get_physical_plan(
        documents
    ) and "Sort" not in get_physical_plan(documents)
    assert rows_of(documents) == [
        (n, [n, n + 300, None, n, n + 300]) for n in range(300)
    ]
    assert documents.select(spark_partition_id()).distinct().count() == 13


def test_contexts_are_sliced_after_single_join_and_decoded_last(spark, either_join):
    matches = [("x", 1, 1, 1), ("y", 1, 1, 1), ("z", 1, 3, 2)]
    matches_df = create_local_df(
        spark, matches, "phrase string, doc_id bigint, pos int, n int"
    )
    documents = create_local_df(
        spark, [(1, [1, None, 2, 1])], "doc_id bigint, tokens array<bigint>"
    )
    contexts = with_contexts(matches_df, documents, 2)
    assert get_physical_plan(contexts).count("Join type") == 1
    words = create_local_df(spark, [(1, "a", 2), (2, "b", 1)], SCHEMAS[WORDS])
    expected = [("x", [], [None, "b"]), ("y", [], [None, "b"]), ("z", ["a", None], [])]
    assert (
        rows_of(decode_contexts(contexts, words), "phrase", "before", "after")
        == expected
    )


def test_merge_delivery_attaches_doc_ids_without_shuffling_tokens(spark, store):
    store.replace({WORDS: create_local_df(spark, [(1, "a", 1)], SCHEMAS[WORDS])})
    texts = make_texts_df(spark, ("d1", "a b a"), ("d2", "a"))
    schema = "line_no bigint, filename string, author string"
    records = create_local_df(spark, [(1, "d1", "Ada")], schema)
    with patch.object(
        deliveries, "attach_doc_ids", wraps=deliveries.attach_doc_ids
    ) as attach_spy:
        deliveries.merge_delivery(store, texts, records, [Field("author")])
    assert "tokens" not in attach_spy.call_args.args[0].columns
    assert rows_of(store.read(counts_table(1))) == [(1, 1, 2)]
    assert rows_of(deliveries.waiting_texts(store), "filename", "tokens") == [
        ("d2", ["a"])
    ]


def test_document_lookup_avoids_sort_merge_join(spark, built):
    filenames = (
        built.read(REGISTRY_TABLE)
        .select("filename")
        .union(spark.sql("SELECT 'not there'"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = look_up_documents(built, filenames)
        assert "SortMergeJoin" not in get_physical_plan(result_df)
        count_rows = rows_of(result_df.where("uses > 0"), "doc_id", "word_id", "uses")
    assert count_rows == rows_of(built.read(counts_table(1)))
    unmatched_df = result_df.where("doc_id IS NULL")
    assert rows_of(unmatched_df, "filename", "word", "uses") == [("not there", None, 0)]


def test_count_lookup_avoids_sort_when_keys_exceed_broadcast_limit(spark, store):
    ids = spark.range(-300, 300).union(spark.range(2**40, 2**40 + 9))
    counts = ids.selectExpr(
        "id AS doc_id", "explode(array(1L, 2L)) AS w1", "3L AS uses"
    )
    store.append({counts_table(1): counts, DOCUMENT_COPIES[counts_table(1)]: counts})
    keys_df = counts.selectExpr("if(doc_id % 3 = 0, doc_id, NULL) AS doc_id")
    low_broadcast_conf = {
        BROADCAST_SETTING: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, low_broadcast_conf):
        result_df = LookupKeys(store, keys_df, "doc_id").word_counts()
        assert "Sort" not in get_physical_plan(result_df)
        assert rows_of(result_df) == rows_of(counts.where("doc_id % 3 = 0"))


def test_count_batches_are_written_non_nullable_with_min_max_statistics(spark, store):
    store.replace(
        {WORDS: create_local_df(spark, [(1, "a", 1), (2, "b", 1)], SCHEMAS[WORDS])}
    )
    IndexSettings(levels=(1, 2)).apply_to(store)
    schema = "doc_id bigint, filename string, tokens array<string>"
    for doc_id in (1, 2):
        append_counts(
            store,
            create_local_df(spark, [(doc_id, f"d{doc_id}", list("aba?b"))], schema),
        )
        [file] = Path(store.paths(counts_table(2))[-1]).glob("*.parquet")
        assert not any(column.nullable for column in pq.read_schema(file))
        w1_stats = pq.read_metadata(file).row_group(0).column(1).statistics
        assert (w1_stats.min, w1_stats.max) == (1, 2)
    assert rows_of(store.read(counts_table(2)).where("w1 = 2")) == [
        (1, 2, 1, 1),
        (2, 2, 1, 1),
    ]
