"""Test benchmark decontamination against a reference edit distance. All items are synthetic."""

import random

import numpy as np

from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    fewest_edits,
    random_text,
    read_table_rows,
)
from wordtide.functions.expressions import create_local_df
from wordtide.llm import decontamination, edit_search, queries
from wordtide.llm.decontamination import drop_contaminated, find_benchmark_items
from wordtide.llm.frames import stored
from wordtide.llm.words import Words


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for pos in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[pos : pos + 1] = rng.choice([[], ["zz"], ["zz", words[pos]]])
    return words


def test_substring_edit_distance_matches_reference():
    rng = np.random.default_rng(0)
    patterns = rng.integers(1, 4, (200, 8))
    regions = rng.integers(1, 4, (200, 13))
    expected = list(map(fewest_edits, patterns.tolist(), regions.tolist()))
    assert edit_search.fewest_edits(patterns, regions).tolist() == expected


def test_recall_at_edit_limit_meets_target_without_false_positives(spark):
    rng = random.Random(0)
    vocabulary = random_text(0, 300).split()
    weights = [1 / rank for rank in range(1, 301)]
    items = [
        rng.choices(vocabulary, weights, k=size)
        for size in (5, 10, 15, 24, 30, 45, 60, 64)
    ]
    texts = []
    for item in items * 60:
        edited = apply_random_edits(item, len(item) // 5 + (rng.random() < 0.2), rng)
        prefix, suffix = (
            rng.choices(vocabulary, weights, k=rng.choice([0, 12])) for _ in "ab"
        )
        texts.append(prefix + edited + suffix)
    docs = documents(spark, map(" ".join, texts))
    result = find_benchmark_items(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    )
    rows = collect_by_id(result, "quoted_items")
    actual = {
        (doc_id, item_id): edits
        for doc_id, matches in enumerate(rows)
        for item_id, edits in matches
    }
    expected = {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := fewest_edits(item, text)) <= len(item) // 5
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected) > 300


def test_edit_limit_applies_to_all_item_lengths(spark):
    rng = random.Random(1)
    items = [random_text(size, size).split() for size in (1, 2, 3, 4, 64, 65, 500)]
    texts, expected = [], []
    for item_id, item in [*enumerate(items)] * 20:
        edited = apply_random_edits(item, len(item) // 5, rng)
        if rng.random() < 0.25:
            edited = edited[: len(item) * 3 // 4]
        texts.append(["before"] * 3 + edited + ["after"] * 3)
        edits = fewest_edits(item, texts[-1])
        expected.append([(item_id, edits)] if edits <= len(item) // 5 else [])
    docs = documents(spark, map(" ".join, texts))
    result = find_benchmark_items(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    )
    actual = collect_by_id(result, "quoted_items")
    assert (
        all(
            matches in (true_matches, [])
            for matches, true_matches in zip(actual, expected)
        )
        and [] in expected
    )
    for item_id in range(len(items)):
        num_found, num_expected = (
            sum(map(len, rows[item_id :: len(items)])) for rows in (actual, expected)
        )
        assert num_found >= 0.9 * num_expected > 0


def test_scripts_without_spaces_are_matched_by_character(spark):
    item = "长江是中国最长的河流吗"
    texts = [f"请问{item}？谢谢", f"abc{item.replace('最', '很')}def", item[:6], "中国"]
    result = find_benchmark_items(
        documents(spark, texts), benchmark(spark, [(1, item)])
    )
    assert collect_by_id(result, "quoted_items") == [[(1, 0)], [(1, 1)], [], []]


def test_edge_cases_with_single_and_multiple_blocks(spark, either_join):
    short_item = random_text(1, 20)
    long_item = random_text(2, 200)
    repetitive_item = "la " * 30
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (None, repetitive_item),
        (4, None),
        (5, "one"),
        (6, ""),
    ]
    halves = [" ".join(short_item.split()[half]) for half in (slice(10), slice(10, 20))]
    cases = {
        f"{random_text(3, 40_000)} “{short_item.upper().replace(' ', ',\n')}”": [
            (1, 0)
        ],
        " ".join(long_item.split()[40:]): [(2, 40)],
        f"{long_item} {repetitive_item * 9} {short_item}": [(None, 0), (1, 0), (2, 0)],
        **dict.fromkeys(
            [*halves, " ".join(long_item.split()[41:]), *EDGE_CASE_TEXTS], []
        ),
        **dict.fromkeys(["one", EDGE_CASE_TEXTS[-1]], [(5, 0)]),
    }
    docs = documents(spark, cases).coalesce(1).sortWithinPartitions("doc_id")
    for block_bytes in (10**6, 600):
        result = find_benchmark_items(
            docs, benchmark(spark, items), block_bytes=block_bytes
        )
        assert collect_by_id(result, "quoted_items") == list(cases.values())
    assert drop_contaminated(docs, benchmark(spark, items)).count() == len(cases) - 5
    single_word_benchmark = benchmark(spark, [(5, "One")])
    assert drop_contaminated(docs, single_word_benchmark).count() == len(cases) - 2
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(cases)


def test_multi_block_search_does_not_materialize_corpus(spark, monkeypatch):
    stored_columns = []

    def stored_spy(df):
        stored_columns.append(df.columns)
        return stored(df)

    monkeypatch.setattr(decontamination, "stored", stored_spy)
    items = [(item_id, random_text(item_id, 20)) for item_id in range(3)]
    docs = documents(
        spark, [items[0][1], items[0][1], random_text(9, 50), None, items[2][1]]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items), block_bytes=200)
    assert (clean_df.columns, collect_by_id(clean_df, "doc_id")) == (
        docs.columns,
        [2, 3],
    )
    assert stored_columns and not any("doc_id" in columns for columns in stored_columns)


def test_multi_block_search_matches_single_block_and_tokenizes_clean_texts_once(
    spark, monkeypatch
):
    tokenized_count = spark.sparkContext.accumulator(0)

    def words_spy(texts, **kwargs):
        tokenized_count.add(sum(text.startswith("clean") for text in texts))
        return Words(texts, **kwargs)

    rng = random.Random(2)
    common_prefix = "which of the following is true".split()
    items = [
        random_text(size, size).split()
        for size in (1, 2, 4, 5, 6, 9, 10, 14, 15, 65, 130)
    ]
    items += [common_prefix + random_text(size, size).split() for size in range(30, 40)]
    contaminated = [
        f"so {' '.join(apply_random_edits(item, len(item) // 5, rng))} then"
        for item in items * 8
    ]
    clean = [f"clean {i} {' '.join(common_prefix)}" for i in range(50)]
    docs = stored(documents(spark, contaminated + contaminated[:1] * 100 + clean))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    expected = collect_by_id(find_benchmark_items(docs, benchmark_df), "quoted_items")
    assert sum(map(bool, expected[: len(contaminated)])) >= 0.95 * len(contaminated)

    monkeypatch.setattr(decontamination, "Words", words_spy)
    monkeypatch.setattr(decontamination, "_TEXT_BYTES_PER_TASK", 4000)
    assert (
        collect_by_id(
            find_benchmark_items(docs, benchmark_df, block_bytes=400), "quoted_items"
        )
        == expected
    )
    assert tokenized_count.value == len(clean)


def test_reports_all_benchmark_items_injected_into_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = read_table_rows(data_dir, "benchmark")
    report_rows = collect_by_id(
        queries.benchmark_contamination(spark, data_dir), "contaminated", "items"
    )
    for doc, (contaminated, reported_ids) in zip(
        read_table_rows(data_dir), report_rows, strict=True
    ):
        text = " ".join(doc["text"].lower().replace("!!", "").split())
        expected_ids = [
            str(i["item_id"])
            for i in items
            if " ".join(i["text"].lower().split()) in text
        ]
        assert (contaminated, reported_ids) == (
            bool(expected_ids),
            ",".join(expected_ids),
        )
