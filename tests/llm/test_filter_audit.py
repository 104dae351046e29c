"""Test radix trie deduplication and the filter audit against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.helpers import in_order, rows_of
from tests.llm.plain import EDGE_CASE_TEXTS, random_text, read_table_rows
from wordtide.functions.expressions import create_local_df
from wordtide.llm import queries
from wordtide.llm.filter_audit import (
    ExactDuplicateFilter,
    audit_filters,
    compute_failure_masks,
)
from wordtide.llm.text_trie import RadixTrie, flag_duplicates, compute_range_bounds

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def get_failed_filters(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
    }
    return {name for name, fails in conditions.items() if fails}


def brute_force_audit(docs, good_ids, toxic_ids):
    docs = [
        (1e30 if i is None else i, text or "", source or "") for i, text, source in docs
    ]
    min_id_by_text = {text: doc_id for doc_id, text, _ in sorted(docs, reverse=True)}
    docs_by_source = defaultdict(list)
    for doc_id, text, source in docs:
        docs_by_source[source].append(
            (
                doc_id,
                get_failed_filters(text)
                | ({"E"} if min_id_by_text[text] < doc_id else set()),
            )
        )
    rows, shapley = [], Counter()
    for source, source_docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining, already_removed = source_docs, []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failed for _, failed in already_removed)
                unique = sum(failed == {name} for _, failed in source_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_by_label,
                )
                rows.append((source, "".join(order), step, *counts, name))
                shapley[source, name] += len(removed)
                already_removed += removed
    return in_order((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in rows)


def make_binary_texts_df(spark, texts):
    rows = [(text_id, text.encode()) for text_id, text in enumerate(texts)]
    return create_local_df(spark, rows, "id bigint, text binary")


@given(st.lists(st.tuples(st.text("ab\0", max_size=5), st.none() | st.integers(0, 4))))
def test_trie_flags_duplicates_of_texts_with_smaller_ids(rows):
    trie = RadixTrie()
    for text, text_id in rows:
        trie.insert(text.encode(), text_id)
    terminals, duplicate_flags = trie.traverse()
    ranked = [(text, 9 if text_id is None else text_id) for text, text_id in rows]
    assert [*duplicate_flags] == [
        any(t == text and i < rank for t, i in ranked) for text, rank in ranked
    ]
    assert terminals.tolist() == [[t for t, _ in rows].index(text) for text, _ in rows]


def test_range_bounds_are_short_unless_texts_share_a_prefix(spark):
    varied_texts, prefixed_texts = (
        [f"{prefix}{random_text(n, 30)}" for n in range(400)]
        for prefix in ("", "z" * 500)
    )
    bounds = compute_range_bounds(
        make_binary_texts_df(spark, varied_texts + prefixed_texts), range_bytes=40_000
    )
    assert bounds == sorted(set(bounds))
    assert max(len(bound) for bound in bounds if not bound.startswith(b"z")) <= 6
    assert sum(56 < len(bound) <= 64 for bound in bounds) >= len(bounds) / 2


def test_exact_and_near_duplicates_do_not_skew_partitions(spark, fixed_partitions):
    common_text = random_text(0, 100)
    texts = [
        text
        for n in range(1000)
        for text in (common_text, f"{common_text} {n}", random_text(n + 1, 100))
    ]
    flagged_df = flag_duplicates(
        make_binary_texts_df(spark, texts), range_bytes=300_000
    )
    rows = flagged_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows if row.is_copy) == list(range(3, 3000, 3))
    assert len(rows) == 3000 and max(Counter(row.task for row in rows).values()) < 600


@pytest.mark.parametrize("range_bytes", [3000, 1 << 26])
def test_audit_matches_brute_force_on_edge_cases(spark, either_join, range_bytes):
    rng = random.Random(1)
    long_text = random_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:-1],
        "la " * 300,
        "A" + "a" * 49,
        "A" + "a" * 48,
    ]
    texts += [
        "a a",
        "1 | 2",
        random_text(1, 199),
        random_text(1, 200),
        random_text(2, 300).upper(),
    ]
    docs = [
        (n, text, rng.choice(["web", "", None])) for n, text in enumerate(texts * 2)
    ]
    docs += [
        docs[4],
        docs[4],
        docs[-1],
        (None, "one", "x"),
        (None, "new", "x"),
        (None, "new", "x"),
    ]
    docs += [(-1, random_text(1, 200), "late"), (3, "same id, other text", "x")]
    rng.shuffle(docs)
    labels = [(4, True, None), (4, False, True), (5, True, False)]
    labels += [(None, True, True), (99, True, True)]

    conflicting_columns = dict.fromkeys(
        ["words", "mask", "part", "id", "key", "_held", "a.b"], lit("mine")
    )
    docs_df = create_local_df(spark, docs, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    masks = compute_failure_masks(
        docs_df, queries.cleaning_filters(), range_bytes=range_bytes
    )
    labels_df = create_local_df(
        spark, labels, "doc_id bigint, good boolean, toxic boolean"
    )
    assert rows_of(audit_filters(masks, "ABCDE", labels_df)) == brute_force_audit(
        docs, {4, 5}, {4}
    )


def test_supports_custom_columns_and_filter_names(spark):
    docs = create_local_df(
        spark, [("b", "x", None), ("a", "x", 1)], "url string, body string, n int"
    )
    filters = {"few": col("n") < 2, "copy": ExactDuplicateFilter()}
    masks = compute_failure_masks(docs, filters, "n", "url", "body")
    assert rows_of(masks) == [("a", "1", 1, 1), ("b", "", 2, 1)]
    audit = audit_filters(masks, [*filters], separator=">").where(
        "part = '1' and step = 2"
    )
    assert rows_of(audit, "filter_order", "removed") == [
        ("copy>few", 1),
        ("few>copy", 0),
    ]
    single_filter_masks = compute_failure_masks(
        docs, {"few": filters["few"]}, "n", "url", "body"
    )
    assert rows_of(single_filter_masks, "doc_id", "mask") == [("a", 1), ("b", 0)]
    with pytest.raises(ValueError, match="between 1 and 7"):
        audit_filters(masks, "ABCDEFGH")


def test_empty_input_returns_empty_audit(spark):
    masks = compute_failure_masks(
        create_local_df(spark, [], DOCUMENTS_SCHEMA), queries.cleaning_filters()
    )
    assert audit_filters(masks, "ABCDE").count() == 0


def test_audit_matches_brute_force_on_corpus(spark, corpus_dir):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_table_rows(corpus_dir)
    ]
    labels = read_table_rows(corpus_dir, "labels")
    good_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[label]}
        for label in ("quality", "toxic")
    )
    result = queries.filter_interactions(spark, corpus_dir)
    assert rows_of(result) == brute_force_audit(docs, good_ids, toxic_ids)
    assert [dtype for _, dtype in result.dtypes[2:-1]] == ["int", *["bigint"] * 7]
