"""Tests for single-shuffle recurring phrase counts, checked against a plain Python reference."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from tests.helpers import in_order, rows_of, make_corpus
from wordtide.operators import recurrence
from wordtide.operators.corpus import Corpus
from wordtide.sources.buckets import get_num_buckets
from wordtide.studies.phrases import (
    phrase_completions,
    find_recurring_phrases,
    top_ngrams,
)


@pytest.fixture
def texts(monkeypatch):
    """Return synthetic ``(tokens, year)`` pairs and force many small ranges.

    ``Corpus.totals`` is removed so that any per-level aggregation raises an error.
    """
    monkeypatch.setattr(recurrence, "ROWS_PER_RANGE", 400)
    monkeypatch.delattr(Corpus, "totals")
    rng, years = random.Random(1), [None, 1999, 2000]
    letters = "aaaaabbBcdefgé"
    texts = [
        (rng.choices(letters, k=rng.randrange(60)), rng.choice(years))
        for _ in range(60)
    ]
    return [*texts, (["a"] * 900, 1999), (list("xyxyzw"), 1900)]


def test_phrase_counts_are_merged_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "ROWS_PER_RANGE", 400)
    rng = random.Random(0)
    years = [None, 0, 1999, 2000, 2**40]
    texts = [
        (rng.choices("aaaabbcdef", k=rng.randrange(60)), rng.choice(years))
        for _ in range(60)
    ]
    texts += [(["a"] * 900, 1999), (list("xyxyxy"), None)]
    occurrences = defaultdict(lambda: defaultdict(list))
    for doc_id, (tokens, year) in enumerate(texts):
        for n in (1, 2, 3, 5):
            for start in range(len(tokens) - n + 1):
                occurrences[n, " ".join(tokens[start : start + n])][year].append(doc_id)
    expected = []
    for phrase, by_year in occurrences.items():
        year_range = [agg(by_year.keys() - {None}, default=None) for agg in (min, max)]
        if sum(map(len, by_year.values())) >= 3:
            expected += [
                (*phrase, y, len(ids), len({*ids}), *year_range)
                for y, ids in by_year.items()
            ]

    corpus = make_corpus(
        spark, [*((" ".join(tokens), year) for tokens, year in texts), (None, 1)]
    )
    phrases_df = find_recurring_phrases(corpus, (1, 2, 3, 5), 3, "year", texts=True)
    assert rows_of(phrases_df) == in_order(expected)


def test_phrase_completions_use_single_shuffle_for_all_lengths(spark, texts):
    next_word_counts = defaultdict(Counter)
    for tokens, _ in texts:
        for n in (2, 3, 5):
            for start in range(len(tokens) - n + 1):
                next_word_counts[n, " ".join(tokens[start : start + n - 1])][
                    tokens[start + n - 1]
                ] += 1
    expected = [
        (
            *context,
            rank,
            word,
            counts[word],
            counts.total(),
            counts[word] / counts.total(),
        )
        for context, counts in next_word_counts.items()
        for rank, word in enumerate(
            sorted(counts, key=lambda w: (-counts[w], w))[:3], 1
        )
        if counts.total() >= 4
    ]
    corpus = make_corpus(
        spark, [*((" ".join(tokens), year) for tokens, year in texts), (None, 1)]
    )
    assert rows_of(phrase_completions(corpus, (2, 3, 5), 4, 3)) == in_order(expected)


def test_top_ngrams_use_single_shuffle(spark, texts):
    texts, occurrences = texts[:-1], defaultdict(lambda: defaultdict(list))
    for doc_id, (tokens, year) in enumerate(texts):
        for n in (1, 2, 4):
            for start in range(len(tokens) - n + 1):
                occurrences[year, n][" ".join(tokens[start : start + n])].append(doc_id)
    expected = [
        (*group_key, rank, ngram, len(doc_ids[ngram]), len({*doc_ids[ngram]}))
        for group_key, doc_ids in occurrences.items()
        for rank, ngram in enumerate(
            sorted(doc_ids, key=lambda g: (-len(doc_ids[g]), g))[:6], 1
        )
    ]
    corpus = make_corpus(spark, [(" ".join(tokens), year) for tokens, year in texts])
    assert rows_of(top_ngrams(corpus, "year", (1, 2, 4), 6)) == in_order(expected)


def test_task_aggregates_multiple_ranges_sequentially(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "ROWS_PER_RANGE", 100)
    tokens_expr = "array(id % 50, id % 7, id) AS tokens"
    documents = spark.range(1400).selectExpr("id % 2 AS `group`", tokens_expr)
    with patch.object(
        recurrence, "materialize", wraps=recurrence.materialize
    ) as materialize_spy:
        bigrams_df = recurrence.find_frequent_ngrams(documents, (2,), 4)[2]
    assert materialize_spy.call_args.args[0].rdd.getNumPartitions() == get_num_buckets(
        spark
    )
    bigrams = [
        (*pair, n % 2) for n in range(1400) for pair in ((n % 50, n % 7), (n % 7, n))
    ]
    expected = [
        (*bigram, count) for bigram, count in Counter(bigrams).items() if bigram[1] < 7
    ]
    assert rows_of(bigrams_df, "w1", "w2", "group", "uses") == in_order(expected)


def test_range_sampling_is_uniform_across_long_and_short_texts(spark):
    tokens_expr = "CASE id WHEN 0 THEN array_repeat(1L, 20000) WHEN 1 THEN NULL ELSE array(2L) END"
    documents = spark.range(20_002).selectExpr(f"{tokens_expr} AS tokens")
    first_words = Counter(
        window[0]
        for (window,) in recurrence._sample_windows(documents, 3, 100).collect()
    )
    assert first_words[1] == 200 and 150 < first_words[2] < 250
