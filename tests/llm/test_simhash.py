"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, spark_partition_id, when

from tests.helpers import rows_of
from tests.llm import plain
from wordtide.functions.expressions import create_local_df
from wordtide.llm import queries
from wordtide.llm.hamming_join import Trie, find_hamming_edges
from wordtide.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def make_clustered_fingerprints(num_clusters, cluster_size):
    rng = random.Random(7)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_clusters))]

    def random_bit_mask():
        return sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))

    return sorted(
        {centre ^ random_bit_mask() for centre in centres for _ in range(cluster_size)}
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_finds_each_close_pair_once(distance):
    values = make_clustered_fingerprints(6, 80)
    trie = Trie.build(np.array(values, np.uint64), np.array([0]))
    actual_pairs = [
        (values[min(pair)], values[max(pair)])
        for batch in trie.close_pairs(distance)
        for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == plain.close_pairs(values, distance)


@pytest.mark.parametrize("max_subtree", [10_000, 20])
def test_hamming_edges_yield_same_components_as_brute_force(spark, max_subtree):
    values = (
        np.array(make_clustered_fingerprints(3, 100), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_local_df(spark, zip(values), "fingerprint bigint")
    edges = find_hamming_edges(fingerprints_df, 3, max_subtree).collect()
    expected = plain.reference_connected_components(
        values, plain.close_pairs(values, 3)
    )
    assert plain.reference_connected_components(values, edges) == expected


def test_fingerprint_matches_reference_for_edge_cases_and_tied_bits(spark):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "two shingles tie here",
        "ÉA éa",
        plain.random_text(0, 3000),
    ]
    hashed_df = plain.documents(spark, texts).withColumn("bits", fingerprint())
    assert [bits % 2**64 for bits in plain.collect_by_id(hashed_df, "bits")] == list(
        map(plain.simhash, texts)
    )


def test_near_duplicates_query_matches_reference(spark, corpus_dir):
    rows = plain.read_table_rows(corpus_dir)
    hashes = [plain.simhash(row["text"]) for row in rows]
    components = plain.reference_connected_components(
        hashes, plain.close_pairs(hashes, 3)
    )
    min_doc_ids = {
        components[bits]: row["doc_id"] for bits, row in zip(hashes[::-1], rows[::-1])
    }
    result_df = queries.near_duplicates(spark, corpus_dir)
    assert plain.collect_by_id(result_df, "fingerprint", "component_id") == [
        (f"{bits:016x}", min_doc_ids[components[bits]]) for bits in hashes
    ]
    assert len(min_doc_ids) < len(rows)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (plain.random_text(seed, 2000) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, f"{text_a} more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ]
    docs_df = create_local_df(
        spark, [*rows, (8, None), (9, " ")], "doc_id bigint, text string"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert rows_of(deduplicated_df) == sorted([(5, text_a), (5, text_b)]) + [
        (8, None),
        (None, text_c),
    ]
    assert rows_of(near_duplicate_groups(docs_df), "doc_id", "component_id") == [
        *[(5, 5)] * 3,
        (7, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        (None, None),
    ]


def test_skewed_group_is_spread_across_partitions(spark, either_join, fixed_partitions):
    duplicate_text = when(col("id") % 4 > 0, "one and the same text")
    text = coalesce(duplicate_text, col("id").cast("string")).alias("text")
    groups_df = near_duplicate_groups(
        spark.range(0, 2000, 1, 4).select("id", text), "id"
    )
    duplicates_df = groups_df.withColumn("task", spark_partition_id()).where(
        "component_id = 1"
    )
    partition_sizes = [
        size for _, size in duplicates_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1500 and max(partition_sizes) < 500
