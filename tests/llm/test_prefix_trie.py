"""Test the z-fast trie and its distributed build against a full prefix table. Turns are synthetic."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import rows_of
from tests.llm.plain import read_table_rows
from tests.llm.plain_chats import (
    EDGE_CASE_TURNS,
    TURNS_SCHEMA,
    group_conversations,
    digest,
    expected_prefix_rows,
)
from wordtide.functions.expressions import create_local_df
from wordtide.llm import prefix_trie
from wordtide.llm.conversations import collect_turns
from wordtide.llm.digests import digest_ids
from wordtide.llm.frames import stored
from wordtide.llm.prefix_trie import build_prefix_trie
from wordtide.llm.queries import prefix_report, read_table
from wordtide.llm.zfast_trie import TrieEntry, ZFastTrie, two_fattest

words = st.text("ab", max_size=20)


def member(word):
    return TrieEntry(
        word, [word[:depth].encode() for depth in range(len(word) + 1)], []
    )


def make_conversations_df(spark, conversations):
    schema = "conv_id bigint, turns array<struct<role: string, text: string>>"
    return create_local_df(spark, conversations.items(), schema)


def collect_node_stats(trie):
    return rows_of(trie.nodes.drop("node", "parent"))


def make_skewed_conversations():
    """Return conversations where a third are duplicates, a third share a first turn, and the rest are random."""
    rng = random.Random(0)
    prompt = ("system", "Be brief.")
    factories = (
        lambda n: [("user", "hi"), ("assistant", "hello")],
        lambda n: [
            prompt,
            ("user", f"question {n % 200}"),
            ("assistant", f"answer {n}"),
        ],
        lambda n: [
            ("user", rng.choice(["hi", "yes"])) for _ in range(rng.randrange(12))
        ],
    )
    return {
        conv_id: factories[n % 3](n)
        for n, conv_id in enumerate(rng.sample(range(10**6), 1500))
    }


@given(st.integers(0, 300), st.integers(1, 300))
def test_two_fattest_returns_number_with_most_trailing_zeros(low, width):
    numbers = range(low + 1, low + width + 1)
    assert two_fattest(low, low + width) == max(
        numbers, key=lambda number: number & -number
    )


@given(st.lists(st.lists(words, max_size=12), max_size=4), words)
def test_search_finds_longest_prefix_and_trie_is_compact(batches, query):
    trie = ZFastTrie(b"")
    inserted = [word for batch in batches for word in batch]
    for batch in batches:
        trie.insert(map(member, batch))
    prefixes = {b""} | {prefix for word in inserted for prefix in member(word).path}
    node, depth = trie.exit_of(member(query).path)
    assert node.witness.path[depth] == max(prefixes & {*member(query).path}, key=len)
    assert node.top < depth <= node.depth

    nodes = trie.bottom_up()
    covered_prefixes = [
        prefix for n in nodes for prefix in n.witness.path[n.top + 1 : n.depth + 1]
    ]
    assert sorted(covered_prefixes) == sorted(prefixes)
    assert all(n.ends or len(n.children) > 1 for n in nodes[:-1])
    terminal_words = [word for n in nodes for word in n.ends if len(word) == n.depth]
    assert sorted(terminal_words) == sorted(inserted)


def test_search_probes_logarithmic_number_of_prefixes():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, depth):
            self.reads += 1
            return super().__getitem__(depth)

    trie = ZFastTrie(b"")
    path = ReadCountingList(member("a" * 777 + "c" * 200).path)
    trie.insert(member("a" * depth + "b") for depth in range(1000))
    assert trie.exit_of(path)[1] == 777
    assert path.reads <= 2 * math.log2(len(path))


@pytest.mark.parametrize(
    ("trie_turns", "max_shared"), [(150, 10**5), (150, 3), (10**6, 10**5)]
)
def test_trie_is_independent_of_partitioning(
    spark, monkeypatch, trie_turns, max_shared
):
    monkeypatch.setattr(prefix_trie, "MAX_SHARED_NODES", max_shared)
    conversations = make_skewed_conversations()
    trie = build_prefix_trie(make_conversations_df(spark, conversations), trie_turns)
    assert collect_node_stats(trie) == [
        row[:-1] for row in expected_prefix_rows(conversations)
    ]

    depths = {bytes(row.node): row.depth for row in trie.nodes.collect()}
    assert all(
        depths.get(row.parent, -1) == row.depth - 1 for row in trie.nodes.collect()
    )
    lengths = {row.conv_id: depths[bytes(row.node)] for row in trie.ends.collect()}
    assert lengths == {conv_id: len(turns) for conv_id, turns in conversations.items()}


def test_duplicates_and_shared_first_turn_do_not_skew_partitions(spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(
        prefix_trie, "stored", lambda df: stored_dfs.append(df) or stored(df)
    )
    build_prefix_trie(make_conversations_df(spark, make_skewed_conversations()))
    partition_sizes = [
        row.n_convs for row in stored_dfs[-1].where("depth = 0").collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1500 / 5


def test_prefix_report_handles_edge_case_turns(spark):
    conflicting_columns = dict.fromkeys(
        ["turns", "path", "node", "sizes", "a.b"], lit("mine")
    )
    turns_df = create_local_df(spark, EDGE_CASE_TURNS, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    conversations = collect_turns(turns_df).withColumn("path", lit("mine"))
    assert rows_of(prefix_report(conversations)) == expected_prefix_rows(
        group_conversations(EDGE_CASE_TURNS)
    )
    assert prefix_report(collect_turns(turns_df.limit(0))).count() == 0


def test_conversations_without_turns_end_at_root(spark):
    report = prefix_report(make_conversations_df(spark, {10: [], 9: None}))
    assert rows_of(report) == [(9, 0, None, 2, 0, 1, 0, digest("9,10"))]


def test_digest_ids_hashes_long_list_across_blocks(spark):
    ids = spark.range(-70_000, 200_000, 3).withColumn("key", lit(b"k"))
    expected = digest(",".join(map(str, range(-70_000, 200_000, 3))))
    assert rows_of(digest_ids(ids, "key", "id", "digest")) == [(b"k", expected)]


def test_prefix_report_matches_reference_on_corpus(spark, corpus_dir):
    turns = [
        tuple(row.values()) for row in read_table_rows(corpus_dir, "conversations")
    ]
    report = prefix_report(
        collect_turns(read_table(spark, corpus_dir, "conversations"))
    )
    assert rows_of(report) == expected_prefix_rows(group_conversations(turns))
    assert Counter(dtype for _, dtype in report.dtypes) == {"bigint": 7, "string": 1}
