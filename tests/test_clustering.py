"""Block-based counts and joins, checked against plain Python and Spark's built-in join."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, zeroifnull

from tests.helpers import in_order, get_physical_plan, rows_of
from wordtide.functions.expressions import create_local_df
from wordtide.operators import blocks, clustering, sizes
from wordtide.operators.ngrams import aggregate_by_first_word
from wordtide.operators.totals import net, merge_word_totals
from wordtide.plans.encoding import load_word_counts
from wordtide.plans.layout import SCHEMAS, WORDS, counts_schema, read_all_counts
from wordtide.sources.buckets import get_num_buckets
from wordtide.sources.store import TSV, TSV_GZIP, Store

WORD_IDS = [None, 0, 0, 1, 1, 1, -3, 2**31 - 1, 7]


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(clustering, "ROWS_PER_RANGE", 300)
    monkeypatch.setattr(clustering, "ROWS_PER_OUTPUT_BATCH", 50)


@pytest.mark.parametrize("largest", [9, 2**40])
def test_counts_only_ngrams_with_word_id_above_watermark(spark, small_ranges, largest):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            rng.choices([*WORD_IDS, largest], k=rng.randrange(90)),
            rng.choice([None, 0, 7]),
        )
        for doc_id in [*range(-30, 5), largest]
    ]
    ngram_counts = Counter()
    positions = defaultdict(list)
    for doc_id, tokens, watermark in rows:
        for i in range(len(tokens)):
            for ngram in (
                tokens[i:end] for end in range(i + 1, min(i + 4, len(tokens)) + 1)
            ):
                if None not in ngram and (watermark is None or max(ngram) > watermark):
                    ngram_counts[doc_id, *ngram] += 1
                    positions[doc_id, *ngram].append(i + 1)

    schema = "doc_id bigint, tokens array<bigint>, known bigint"
    documents_df = create_local_df(spark, [*rows, (5, None, None), (6, [], 0)], schema)
    windows = clustering.TokenWindows(documents_df, 4, places=True, after="known")
    for n, counts_df in windows.counts([1, 2, 4]).items():
        expected = [
            (*key, count) for key, count in ngram_counts.items() if len(key) == n + 1
        ]
        assert rows_of(counts_df) == in_order(expected)
    deltas = [
        (*key, [b - a for a, b in pairwise([0, *pos])])
        for key, pos in positions.items()
    ]
    expected_postings = sorted(
        (row for row in deltas if len(row) == 3), key=lambda row: row[1::-1]
    )
    assert list(map(tuple, windows.postings().collect())) == expected_postings


def test_join_records_matches_inner_join_without_sort_merge(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(blocks, "_JOINED_ROWS_PER_PART", 10)
    rows = [
        (w2, doc_id)
        for doc_id in (None, 0, 1, 2, 3, 2**40)
        for w2 in (None, 5, 5, 2**35)
    ]
    counts_df = create_local_df(spark, rows, "w2 bigint, doc_id bigint")
    records = [
        (0, "a", 1),
        (2, None, None),
        (2**40, "é", 2**33),
        (9, "b", 0),
        (None, "c", 0),
    ]
    records_df = create_local_df(
        spark, records, "doc_id bigint, filename string, nwords bigint"
    )
    joined_df = blocks.join_records(counts_df, records_df)
    assert rows_of(joined_df) == rows_of(counts_df.join(records_df, "doc_id"))
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    duplicated_df = records_df.union(records_df)
    assert rows_of(blocks.join_records(counts_df, duplicated_df)) == rows_of(
        counts_df.join(duplicated_df, "doc_id")
    )


def test_sorting_by_word_keeps_partition_size_bounded(spark, small_ranges):
    df = spark.range(6000).selectExpr(
        "-id AS doc_id", "if(id % 2 = 0, 1, id << 30) AS w1"
    )
    sorted_rows = (
        clustering.in_word_order(df).withColumn("part", spark_partition_id()).collect()
    )
    assert [(row.w1, row.doc_id) for row in sorted_rows] == rows_of(df, "w1", "doc_id")
    assert max(Counter(row.part for row in sorted_rows).values()) < 450


def test_loads_and_aggregates_gzip_shards(spark, store, tmp_path):
    counts = [(doc_id, 1, 2) for doc_id in (-65, -1, 0, 0, 31, 32, 63, 64, 2**40)]
    source_store = Store(spark, str(tmp_path / "files"))
    source_store.append(
        {"counts": create_local_df(spark, counts, counts_schema(1))}, TSV_GZIP
    )
    source_store.append(
        {WORDS: create_local_df(spark, [(1, "a", 18)], SCHEMAS[WORDS])}, TSV
    )
    assert list(tmp_path.glob("files/tables/counts/*/*.gz"))
    assert rows_of(source_store.read("counts")) == counts
    load_word_counts(
        store, source_store.paths(WORDS), {1: source_store.paths("counts")}
    )
    assert rows_of(aggregate_by_first_word(read_all_counts(store))) == [
        (1, 1, 9, 18, 8)
    ]


def test_merges_totals_into_bounded_partitions_sorted_by_word(spark, small_ranges):
    rng = random.Random(0)
    choices = (
        ["year", "month"],
        [None, 0, 1999, 2**40],
        [None, "", "é"],
        [None, *range(40)],
    )
    signs = rng.choices([1, -1], k=3000)
    rows = [(*map(rng.choice, choices), sign * 2**30, sign) for sign in signs]
    group_schema = "time_measure string, bucket long, `by_a.b` string"
    deltas_df = create_local_df(
        spark, rows, f"{group_schema}, word_id long, uses long, texts long"
    )
    totals_df = merge_word_totals(deltas_df, ["a.b"])
    assert rows_of(totals_df) == rows_of(net(deltas_df, deltas_df.columns[:4]))
    word_partitions = totals_df.select(
        zeroifnull("word_id"), spark_partition_id()
    ).collect()
    assert word_partitions == sorted(word_partitions)
    assert (
        max(Counter(partition_id for _, partition_id in word_partitions).values()) < 450
    )


@pytest.mark.parametrize("size", [0, 1, 500])
@pytest.mark.parametrize("largest", [3, 2**30, 2**63 - 1])
def test_argsort_is_stable_for_any_key_width(size, largest):
    rng = random.Random(0)
    values = [-largest - 1, 0, 1, largest]
    rows = [
        (rng.choice(values), rng.random() < 0.5, rng.choice(values))
        for _ in range(size)
    ]
    keys = (np.array([row[i] for row in rows]) for i in range(3))
    order, ties = blocks.argsort_with_ties(*keys)
    assert order.tolist() == sorted(range(size), key=rows.__getitem__)
    assert ties.tolist() == [a == b for a, b in pairwise([None, *sorted(rows)])]


def test_task_counts_multiple_adjacent_ranges_in_order(spark, small_ranges):
    documents_df = spark.range(3000).selectExpr(
        "-id AS doc_id", "array(1L, id % 90, 1L) AS tokens"
    )
    counts_df = clustering.TokenWindows(documents_df, 2).counts([1])[1]
    assert counts_df.rdd.getNumPartitions() == get_num_buckets(spark)
    expected = Counter((word, -n) for n in range(3000) for word in (1, n % 90, 1))
    assert [((row.w1, row.doc_id), row.uses) for row in counts_df.collect()] == sorted(
        expected.items()
    )


def test_document_sizes_partition_count_scales_with_documents(spark, monkeypatch):
    monkeypatch.setattr(sizes, "_DOCUMENTS_PER_PART", 40)
    monkeypatch.setattr(blocks, "_ROWS_DEALT_AT_ONCE", 10)
    rng = random.Random(0)
    doc_ids = {
        n: rng.choices([None, 2**40, *range(-50, 150)], k=300) for n in (1, 2)
    } | {3: []}
    counts = {
        n: create_local_df(spark, list(zip(ids)), "doc_id bigint")
        for n, ids in doc_ids.items()
    }
    sizes_df = sizes.compute_document_sizes(counts, 200)
    assert sizes_df.rdd.getNumPartitions() == 6
    row_counts = Counter(
        doc_id for doc_id in doc_ids[1] + doc_ids[2] if doc_id is not None
    )
    assert rows_of(sizes_df) == in_order(
        [
            (doc_id, doc_ids[1].count(doc_id), row_counts[doc_id])
            for doc_id in row_counts
        ]
    )
