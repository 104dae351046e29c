"""Removing repeated bytes and repeated words, against counting every window."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_duplicate_spans,
    documents,
    random_text,
    read_table_rows,
)
from wordtide.llm import arrays, minimisers, queries, substring_dedup
from wordtide.llm.run_length_index import RunLengthIndex
from wordtide.llm.substring_dedup import remove_repeated_words
from wordtide.llm.suffix_dedup import remove_repeated_bytes


def make_repetitive_texts():
    """Return duplicates, texts sharing a passage, periodic texts, and texts over a tiny alphabet."""
    rng = random.Random(1)
    passage = random_text("shared", 40)
    return [
        *EDGE_CASE_TEXTS,
        *[random_text("copied", 60)] * 3,
        *(
            f"{random_text(n, 20)} {passage} {random_text(-n, 20)}"
            for n in range(1, 12)
        ),
        passage.replace(" ", " \n\t"),
        "ab " * 13 + "a",
        "xy zw " * 200,
        f"{random_text('twice', 30)} between {random_text('twice', 30)}",
        *(" ".join(rng.choices("pq", [9, 1], k=60)) for _ in range(10)),
    ]


def build_run_length_index(strings):
    return RunLengthIndex.build(*arrays.flatten_bytes(pa.array(strings, pa.binary())))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(b"ab\0\xff")).map(bytes), min_size=1, max_size=5)
)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]

    def longest_match_length(suffix):
        lengths = range(1, len(suffix) + 1)
        return sum(
            sum(other.startswith(suffix[:n]) for other in suffixes) > 1 for n in lengths
        )

    assert build_run_length_index(strings).matching_statistics().tolist() == list(
        map(longest_match_length, suffixes)
    )


def test_duplicate_texts_add_few_runs_to_index():
    text = random_text(0, 200).encode()
    assert (
        len(build_run_length_index([text] * 50).runs)
        <= len(build_run_length_index([text]).runs) + 50
    )


def test_rebatch_by_key_does_not_split_groups():
    keys = np.repeat(np.arange(6), [1, 7, 2, 2, 1, 3])
    batches = pa.table({"key": keys}).to_batches(max_chunksize=3)
    blocks = [
        block["key"].to_pylist() for block in arrays.rebatch_by_key(batches, "key", 3)
    ]
    assert blocks == [[0] + [1] * 7, [2, 2, 3, 3], [4, 5, 5, 5]]


@pytest.mark.parametrize("width, bucket", [(1, 1000), (36, 1000), (36, 2)])
def test_removes_all_occurrences_of_repeated_bytes(spark, width, bucket):
    texts = make_repetitive_texts()
    result = remove_repeated_bytes(documents(spark, texts), "text", width, bucket)
    encoded = [(text or "").encode() for text in texts]
    assert collect_by_id(result, "n_bytes", "n_removed", "removed_spans", "kept") == [
        (len(text), len(text) - len(kept), spans, bytes(kept))
        for text, (spans, kept) in zip(encoded, find_duplicate_spans(encoded, width))
    ]


@pytest.mark.parametrize("width, bucket", [(1, 1000), (12, 1000), (12, 2)])
def test_removes_all_occurrences_of_repeated_words(spark, width, bucket):
    texts = make_repetitive_texts()
    result = remove_repeated_words(documents(spark, texts), "text", width, bucket)
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    assert collect_by_id(result, "n_words", "n_removed", "removed_spans", "kept") == [
        (len(words), len(words) - len(kept), spans, b" ".join(kept).decode())
        for words, (spans, kept) in zip(
            tokenized, find_duplicate_spans(tokenized, width)
        )
    ]


def test_match_requires_minimum_length_within_one_document(spark):
    full_text, short_text, split_text = (
        random_text(seed, 99).replace("é", "e")[:400] for seed in range(3)
    )
    texts = [
        full_text,
        f"<{full_text}>",
        f"1{short_text[1:]}2",
        f"3{short_text[1:]}4",
        split_text,
        split_text[:200],
        split_text[200:],
    ]
    sorted_docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    assert collect_by_id(remove_repeated_bytes(sorted_docs), "n_removed") == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
    ]


def test_finds_repeat_at_end_of_long_text(spark):
    passage = random_text("passage", 100)
    docs = documents(spark, [f"{passage} {random_text(0, 100_000)}\n{passage}"])
    assert collect_by_id(remove_repeated_bytes(docs), "n_removed") == [
        2 * len(passage.encode())
    ]
    assert collect_by_id(remove_repeated_words(docs), "removed_spans") == [
        [(0, 100), (100_100, 100_200)]
    ]


@pytest.fixture
def in_tiny_pieces(monkeypatch):
    """Force tiny chunk sizes and return texts, most of which share one very common passage."""
    monkeypatch.setattr(minimisers, "_CHUNK_BYTES", 50)
    monkeypatch.setattr(substring_dedup, "_PIECE_BYTES", 20)
    return make_repetitive_texts() + [
        f"{n} {random_text('very common', 20)} {n}" for n in range(300)
    ]


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_chunking_and_salted_joins_preserve_all_byte_windows(
    spark, in_tiny_pieces, either_join
):
    result = remove_repeated_bytes(documents(spark, in_tiny_pieces), min_bytes=36)
    expected = find_duplicate_spans(
        [(text or "").encode() for text in in_tiny_pieces], 36
    )
    assert collect_by_id(result, "kept") == [bytes(kept) for _, kept in expected]


def test_chunking_preserves_all_word_windows(spark, in_tiny_pieces):
    result = remove_repeated_words(documents(spark, in_tiny_pieces), window_words=12)
    expected = find_duplicate_spans(
        [tuple((text or "").encode().split()) for text in in_tiny_pieces], 12
    )
    assert collect_by_id(result, "kept") == [
        b" ".join(kept).decode() for _, kept in expected
    ]


def test_repeated_words_report_matches_reference_on_corpus(spark, corpus_dir):
    tokenized = [
        tuple(row["text"].encode().split()) for row in read_table_rows(corpus_dir)
    ]
    expected = [
        sha256(b" ".join(kept)).hexdigest()
        for _, kept in find_duplicate_spans(tokenized, 35)
    ]
    assert (
        collect_by_id(queries.repeated_words(spark, corpus_dir), "kept_sha256")
        == expected
    )


def test_repeated_bytes_report_matches_reference_on_corpus(spark, corpus_dir):
    encoded = [row["text"].encode() for row in read_table_rows(corpus_dir)]
    expected = [
        (len(s), sha256(bytes(kept)).hexdigest())
        for s, kept in find_duplicate_spans(encoded, 400)
    ]
    assert (
        collect_by_id(
            queries.repeated_bytes(spark, corpus_dir), "n_spans", "kept_sha256"
        )
        == expected
    )
    assert any(n_spans for n_spans, _ in expected)
