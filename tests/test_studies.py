"""Edge-case tests for the studies, and accuracy tests for estimates against exact counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.brute_force import count_ngrams, select
from tests.helpers import assert_same_rows, rows_of, make_corpus
from wordtide.functions.expressions import create_local_df
from wordtide.operators.components import connected_components
from wordtide.operators.ngrams import NGRAM_LEVELS
from wordtide.queries import estimates
from wordtide.queries.archive import YEAR, Archive
from wordtide.studies import change, composition, networks


@pytest.fixture(params=["sample", "odd"])
def folder(request, archives):
    return archives[request.param]


def exact_ngram_counts(data_dir):
    counts_by_level = {n: Counter() for n in NGRAM_LEVELS}
    for (tokens,) in select(data_dir, "SELECT tokens FROM docs"):
        for n in NGRAM_LEVELS:
            counts_by_level[n].update(count_ngrams(tokens, n))
    return counts_by_level


def test_approx_distinct_ngrams_is_within_five_percent(spark, folder):
    exact_counts = defaultdict(Counter)
    for load_no, tokens in select(folder, "SELECT load_no, tokens FROM docs"):
        for n in NGRAM_LEVELS[: len(tokens)]:
            for group in (load_no, None):
                exact_counts[n, group].update(count_ngrams(tokens, n))
    rows = estimates.approx_distinct_ngrams(spark, folder).collect()
    assert {(row.n, row.load_no): (row.runs, row.distinct_grams) for row in rows} == {
        group: (counts.total(), pytest.approx(len(counts), rel=0.05, abs=2))
        for group, counts in exact_counts.items()
    }


def test_approx_frequent_ngrams_finds_all_heavy_hitters_across_arrow_batches(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    try:
        rows = estimates.approx_frequent_ngrams(spark, data_dir).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for n, counts in exact_ngram_counts(data_dir).items():
        total = counts.total()
        reported = {tuple(row.gram.split(" ")): row for row in rows if row.n == n}
        assert {
            ngram for ngram, count in counts.items() if count >= total / 2000
        } <= reported.keys()
        for ngram, row in reported.items():
            assert row.runs == total
            assert (
                max(row.uses, total / 4000) <= counts[ngram] <= row.uses + total / 8000
            )


def test_approx_phrase_counts_never_underestimates_and_has_bounded_error(spark, folder):
    exact_counts = exact_ngram_counts(folder)
    phrases = dict(
        select(folder, "SELECT id, tokens FROM word_splits WHERE origin = 'search'")
    )
    rows = estimates.approx_phrase_counts(spark, folder).collect()
    valid_ids = {
        search_id
        for search_id, tokens in phrases.items()
        if len(tokens or []) in NGRAM_LEVELS
    }
    assert sorted(row.search_id for row in rows) == sorted(valid_ids)

    errors = [
        (row.uses - exact_counts[row.n][tuple(phrases[row.search_id])]) / row.runs
        for row in rows
    ]
    assert all(row.runs == exact_counts[row.n].total() for row in rows)
    assert min(errors) >= 0
    assert sum(error <= 1e-4 for error in errors) >= 0.95 * len(rows)


def test_approx_length_quantiles_has_bounded_rank_error(spark, folder):
    lengths = dict(
        select(folder, "SELECT feed, list_sort(list(len(tokens))) FROM docs GROUP BY 1")
    )
    rows = estimates.approx_length_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(lengths)
    for feed, percentile, doc_count, token_count in rows:
        ranks = [
            rank
            for rank, length in enumerate(lengths[feed], 1)
            if length == token_count
        ]
        assert doc_count == len(lengths[feed])
        assert (
            min(abs(rank - doc_count * percentile / 100) for rank in ranks)
            <= doc_count / 100 + 1
        )


def test_sampled_word_trend_is_deterministic_and_approximates_exact_totals(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    documents = select(
        data_dir, "SELECT air_date_year, tokens FROM docs JOIN records USING (filename)"
    )
    trend_df = estimates.sampled_word_trend(spark, data_dir)
    rows = trend_df.collect()
    assert_same_rows(rows, estimates.sampled_word_trend(spark, data_dir).collect())
    assert {row[YEAR]: row.texts for row in rows} == Counter(
        year for year, _ in documents
    )
    for estimate, values in [
        (10 * sum(row.sampled_texts for row in rows), [1] * len(documents)),
        (sum(row.est_tokens for row in rows), [len(tokens) for _, tokens in documents]),
        (
            sum(row.est_hits for row in rows),
            [tokens.count("test") for _, tokens in documents],
        ),
    ]:
        standard_error = 3 * math.hypot(*values)
        assert abs(estimate - sum(values)) <= 4 * standard_error


def test_join_based_composition_fit_matches_brute_force(spark, archives):
    corpus = Archive(spark, archives["odd"]).corpus(YEAR, "series")
    adjusted_df = composition.composition_adjusted_trend(
        corpus, YEAR, "series", max_dense_strata=1
    )
    assert_same_rows(
        adjusted_df.collect(), brute_force.composition_adjusted_trend(archives["odd"])
    )


def test_adjustment_removes_trend_caused_only_by_composition_shift(spark):
    rows = [("a a a b", 2000, "x"), ("a b b b", 2000, None), ("a b b b", 2001, None)]
    corpus = make_corpus(spark, rows, "year bigint, series string")
    adjusted_df = composition.composition_adjusted_trend(
        corpus, "year", "series", min_uses=1
    )
    constant_rate = 1e6 * 5 / 12
    expected = [
        ("a", 2000, 500_000.0, constant_rate),
        ("a", 2001, 250_000.0, constant_rate),
    ]
    # The fit converges to the constant rate, but twenty iterations only approximate it.
    assert_same_rows(
        adjusted_df.where("word = 'a'").collect(), expected, tolerance=1e-8
    )


def test_constant_rates_have_zero_error_zero_slope_and_null_correlation(spark):
    rows = [
        ("a b b " * repeats, year) for repeats in (1, 7, 13) for year in (2000, 2003)
    ]
    corpus = make_corpus(spark, rows)
    assert (
        rows_of(change.trend_standard_errors(corpus, "year", 1), "std_error")
        == [(0.0,)] * 4
    )
    assert (
        rows_of(change.rising_and_falling_words(corpus, "year", 1), "slope")
        == [(0.0,)] * 2
    )
    assert rows_of(change.correlated_words(corpus, "year", "a", 1)) == [("b", 84, None)]


def test_year_divergence_is_zero_for_identical_and_one_for_disjoint_distributions(
    spark,
):
    corpus = make_corpus(
        spark, [("a b", 2000), ("b a a b", 2001), ("c", 2002), ("a", 20117)]
    )
    expected = [(2000, 2001, 2, 0.0), (2000, 2002, 0, 1.0), (2001, 2002, 0, 1.0)]
    assert_same_rows(change.year_divergence(corpus, "year").collect(), expected)


def test_long_shuffled_path_is_one_connected_component(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges = [*zip(nodes, nodes[1:]), (300, 301), (301, 300), (400, 400)]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert rows_of(components_df) == [
        *((node, 0) for node in range(200)),
        (300, 300),
        (301, 300),
    ]


def test_pagerank_converges_on_graph_with_closed_cycle(spark):
    corpus = make_corpus(spark, [("start a b a", 2000), ("alone", 2000)])
    teleport_prob = 1 / 7
    expected = [
        ("a", 1, 8 / 3 * teleport_prob),
        ("b", 1, 7 / 3 * teleport_prob),
        ("alone", 0, teleport_prob),
        ("start", 1, teleport_prob),
    ]
    assert_same_rows(
        networks.word_network_rank(corpus, damping=0.5).collect(), expected, 1e-7
    )
