"""Naive reference implementations of the operators, and synthetic texts to test them with."""

import random
from collections import Counter
from itertools import combinations, groupby

import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from wordtide.functions.expressions import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "  leading and trailing  ",
    "naïve Ünïcode ΟΔΥΣΣΕΥΣ İstanbul é ſ 日本語のテキスト 😀👍🏽 𝒳",
    "no break   thin space 　 next\u0085line \x1c unit\x00null﻿",
    "it's they'LL 've 3.14 1,000,000 ½ a_b x--y !!!!!!! aaaaaaa",
    "▁marked ▁ text▁ <s> </s> <unk> <0x41>",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "line one\nline one\r\nline one\n\n \nline two",
]


def documents(spark, texts):
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def collect_by_id(df, *columns):
    """Collect columns in ``doc_id`` order, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows]


def read_table_rows(folder, name="documents"):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return sorted(rows, key=lambda row: next(iter(row.values())))


def random_text(seed, n_words):
    """Generate a text of random words that rarely repeat."""
    rng = random.Random(seed)
    alphabet = "abcdefghijklmné"
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def find_duplicate_spans(sequences, window_size):
    """Yield each sequence's maximal duplicate spans and the elements outside them.

    A duplicate span is covered by windows that occur more than once across all sequences.
    """

    def sliding_windows(sequence):
        return [
            sequence[start : start + window_size]
            for start in range(len(sequence) - window_size + 1)
        ]

    counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence)
    )
    for sequence in sequences:
        covered = [False] * len(sequence)
        for start, window in enumerate(sliding_windows(sequence)):
            if counts[window] > 1:
                covered[start : start + window_size] = [True] * window_size
        spans = [
            list(span)
            for is_dup, span in groupby(range(len(sequence)), covered.__getitem__)
            if is_dup
        ]
        remaining = [
            element for element, is_dup in zip(sequence, covered) if not is_dup
        ]
        yield [(span[0], span[-1] + 1) for span in spans], remaining


def simhash(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def close_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def fewest_edits(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
