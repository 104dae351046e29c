"""Tests for index appends, revisions, withdrawals, backfills, compaction and audits."""

import json
import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from tests.helpers import rows_of, stopped_before_writing, make_texts_df
from tests.small_index import (
    RECORDS,
    TEXTS,
    collection,
    collect_tables,
    violations,
    write_lines,
)
from wordtide.functions.expressions import create_local_df
from wordtide.operators.clustering import build_clustered_counts
from wordtide.operators.documents import tokenize_documents
from wordtide.operators.trends import Search, trend
from wordtide.plans import maintenance, metadata, shards, word_list
from wordtide.plans.index import Collection, append_documents, build_index
from wordtide.plans.layout import (
    CATALOG_TABLE,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    REGISTRY_TABLE,
    RETRACTED,
    WITHDRAWN,
    WORDS,
    IndexSettings,
    open_corpus,
    read_all_counts,
)
from wordtide.plans.salvage import salvage_index
from wordtide.queries.archive import Archive
from wordtide.sources.catalog import read_catalog, read_field_descriptions
from wordtide.sources.store import Store
from wordtide.sources.tsv import read_tsv


def hits(store, phrase="cat", by="date_year"):
    return rows_of(
        trend(open_corpus(store.reopen()), [Search(phrase)], [by]), by, "nwords", "hits"
    )


def test_incremental_append_preserves_existing_data(spark, index, built, tmp_path):
    # A new document, the text for an existing record, and the record for a pending text.
    texts = ["d6\tdog cat", "d5\tcat cat", "d1\tignored"]
    records = [
        '{"filename":"d6","date":2002,"genre":"poem"}',
        '{"filename":"d4","date":2003}',
    ]
    with pytest.raises(ValueError, match="not the whole collection"):
        append_documents(
            index, collection(spark, tmp_path, texts, records), whole_collection=True
        )

    old_paths = {
        table: index.paths(table)
        for table in (CATALOG_TABLE, "bridge_genre", "ngrams_1")
    }
    append_documents(index, collection(spark, tmp_path, texts, records))
    assert {table: index.paths(table)[:-1] for table in old_paths} == old_paths
    assert hits(index) == [
        (1970, 3, 0),
        (2000, 8, 2),
        (2002, 2, 1),
        (2003, 1, 1),
        (None, 2, 2),
    ]
    assert hits(index, by="genre") == [("pets", 11, 2), ("poem", 10, 3), (None, 3, 3)]
    old_words = rows_of(built.read(WORDS))
    assert rows_of(index.read(WORDS)) == [(1, "cat", 6), *old_words[1:], (9, "dog", 1)]
    assert rows_of(index.read("dictionary_genre"), "value_id", "uses") == [
        (1, 3),
        (2, 2),
    ]
    assert violations(index) == {}


def test_revisions_retract_old_counts_and_compaction_drops_them(spark, index):
    first_shard = index.paths("ngrams_1")
    maintenance.revise_documents(
        index, make_texts_df(spark, ("d2", "hat"), ("zz", "cat"))
    )
    maintenance.revise_documents(
        index, make_texts_df(spark, ("d2", "old"), ("d2", "cat cat"))
    )
    assert index.paths("ngrams_1")[:1] == first_shard
    assert rows_of(index.read(DOC_LENGTHS_TABLE)) == [
        (1, 8, 1),
        (2, 2, 3),
        (3, None, 1),
    ]
    assert hits(index) == [(1970, 2, 2), (2000, 8, 2), (None, 0, 0)]

    counts_before = rows_of(read_all_counts(index))
    maintenance.compact_index(index)
    assert len(index.paths("ngrams_1")) == 1 and not index.has(RETRACTED)
    assert rows_of(read_all_counts(index)) == counts_before
    assert violations(index) == {}


def test_withdrawal_is_atomic_and_blocks_reingestion(spark, index, tmp_path):
    withdrawals_df = create_local_df(
        spark, [("d1",), ("d1",), ("zz",), (None,)], "filename string"
    )
    with stopped_before_writing(WITHDRAWN):
        maintenance.withdraw_documents(index.reopen(), withdrawals_df)
    assert index.reopen().version == index.version

    maintenance.withdraw_documents(index, withdrawals_df)
    maintenance.withdraw_documents(index.reopen(), withdrawals_df)
    assert index.reopen().version == index.version
    assert rows_of(index.read(WORDS))[:2] == [(1, "cat", 1), (2, "The", 0)]
    assert rows_of(index.read("dictionary_genre"), "value_id", "uses") == [
        (1, 1),
        (2, 0),
    ]
    assert rows_of(index.read("encoded_bridge_genre")) == [(2, 1, 1)]

    append_documents(
        index, collection(spark, tmp_path, TEXTS, [*RECORDS, '{"filename":"d4"}'])
    )
    assert hits(index) == [(1970, 3, 0), (None, 1, 1)]
    assert rows_of(index.read(CATALOG_TABLE), "doc_id") == [(2,), (3,), (4,), (5,)]


def test_backfill_is_idempotent_and_adds_only_new_words_of_unchanged_texts(
    spark, store, tmp_path
):
    texts_df = make_texts_df(
        spark, ("d1", "a a new a"), ("d2", "a new"), ("d3", "new a a")
    )
    source = Collection.from_tables(texts_df, texts_df.drop("text"), [])
    build_index(store, source, IndexSettings(levels=(1, 2), max_words=1))
    IndexSettings(levels=(1, 2)).apply_to(store)
    word_list.update_word_list(store, source.documents("words"))

    current_df = tokenize_documents(
        make_texts_df(spark, ("d1", "a a new a"), ("d2", "a a revised"))
    )
    with stopped_before_writing(FINISHED_KEYS_TABLE, after_writes=1):
        maintenance.backfill_new_words(store, current_df)
    for _ in range(2):
        maintenance.backfill_new_words(store, current_df)
    assert hits(store, "new a", "filename") == [
        ("d1", 4, 1),
        ("d2", 1, 0),
        ("d3", 2, 0),
    ]
    assert rows_of(store.read("report_not_backfilled")) == [
        ("d2", "revised"),
        ("d3", "no_text"),
    ]
    assert len(store.paths("ngrams_2")) == 2


def test_audit_detects_missing_and_orphaned_counts(spark, built, tmp_path):
    def corrupt_and_audit(table, corrupt):
        store_copy = Store(spark, shutil.copytree(built.folder, str(tmp_path / table)))
        for file in Path(*store_copy.paths(table)).glob("*.parquet"):
            pq.write_table(corrupt(pq.read_table(file)), file)
            file.with_name(f".{file.name}.crc").unlink()
        return violations(store_copy)

    def drop_second_document(rows):
        return rows.filter([doc_id != 2 for doc_id in rows["doc_id"].to_pylist()])

    totals_mismatch = {"shards_match_their_totals": 1}
    assert corrupt_and_audit("ngrams_1", drop_second_document) == totals_mismatch | {
        "counts_fit_document_lengths": 1
    }
    assert corrupt_and_audit("ngrams_4", lambda rows: rows[:0]) == totals_mismatch
    assert corrupt_and_audit("ngrams_2", lambda rows: rows[:-1]) == totals_mismatch
    assert corrupt_and_audit(CATALOG_TABLE, drop_second_document) == {
        "counted_documents_are_catalogued": 1
    }


def test_clustering_writes_rare_word_to_one_file_and_common_word_to_several(
    spark, store
):
    rare_id = col("id") % 999 + 2
    documents_df = spark.range(3000).select(
        col("id"), array(lit(1), rare_id, lit(1), rare_id)
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        counts = build_clustered_counts(documents_df.toDF("doc_id", "tokens"), (1, 2))
        shards.write_shards(store, counts, in_order=True)
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert rows_of(store.read("ngrams_2").groupBy("uses").count()) == [
        (1, 3000),
        (2, 3000),
    ]
    ids_per_file = [
        pq.read_table(file)["w1"]
        for file in Path(*store.paths("ngrams_1")).glob("*.parquet")
    ]
    id_ranges = [
        range(word_ids[0].as_py(), word_ids[-1].as_py() + 1)
        for word_ids in ids_per_file
    ]
    assert len(id_ranges) == 8
    assert (
        sum(1 in id_range for id_range in id_ranges) >= 3
        and sum(1000 in id_range for id_range in id_ranges) == 1
    )


def test_salvage_keeps_valid_rows_and_reports_drop_reasons(spark, archives, store):
    tables = ("stored_counts", "stored_documents", "stored_words")
    counts_df, documents_df, words_df = map(
        Archive(spark, archives["odd"]).table, tables
    )
    totals_df = counts_df.dropna(subset="ngram_rows")
    salvage_index(
        counts_df.where("ngram_rows is null"), totals_df, documents_df, words_df, store
    )

    assert hits(store, "a", "filename") == [("empty", 0, 0), ("kept", 3, 3)]
    assert rows_of(store.read(FINISHED_KEYS_TABLE), "filename") == [
        ("empty",),
        ("kept",),
    ]
    assert (
        store.read("report_encode_again").count()
        == store.read(REGISTRY_TABLE).count() - 2
        == 6
    )
    assert dict(
        store.read("report_dropped_counts").groupBy("reason").sum("copies").collect()
    ) == {
        **dict.fromkeys(["bad_level", "bad_uses", "bad_word_ids", "no_document"], 1),
        **dict.fromkeys(
            ["broken_batch", "counted_in_another_batch", "repeated_row"], 1
        ),
        **{"damaged_document": 5, "duplicate_document": 1, "unknown_document": 1},
    }
    assert violations(store) == {"words_are_unique": 1}


def test_field_inference_does_not_encode_all_distinct_columns(spark, store, tmp_path):
    lines = [
        json.dumps({"filename": f"d{n}", "kind": "x", "Kind": n / 2}) for n in range(3)
    ]
    catalog = read_catalog(spark, write_lines(tmp_path / "catalog", lines))
    metadata.import_undescribed_catalog(store, catalog)
    assert collect_tables(store)[CATALOG_TABLE][1] == (2, "d1", "0.5", "x", None)
    assert store.read("encoded_catalog").columns == [
        "doc_id",
        "filename",
        "nwords",
        "kind_2__id",
    ]
    inferred_fields = read_field_descriptions(
        spark, store.document_path(metadata.DESCRIPTIONS)
    )
    assert [(f.catalog_key, f.role) for f in inferred_fields] == [
        ("Kind", "etc"),
        ("kind", "categorical"),
    ]


def test_word_list_recount_does_not_materialize_tokens_of_indexed_texts(
    spark, index, tmp_path
):
    full_collection = collection(spark, tmp_path, [*TEXTS, "d5\tcat nap"])
    with patch.object(
        full_collection, "documents", wraps=full_collection.documents
    ) as documents_spy:
        append_documents(index, full_collection, whole_collection=True)
    documents_spy.assert_not_called()
    assert {("cat", 4), ("nap", 1)} <= set(rows_of(index.read(WORDS), "word", "uses"))
