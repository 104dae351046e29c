"""Tests for held-out model accuracy, label leakage and recovery of synthetic structure."""

import random
from collections import Counter
from itertools import permutations, product
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from tests.brute_force import select
from tests.helpers import assert_same_rows, rows_of, make_corpus
from wordtide.functions.expressions import create_local_df
from wordtide.models import dating, labels, related, shapes, topics
from wordtide.operators import matrices, neighbours
from wordtide.operators.matrices import normalize_rows
from wordtide.queries import models
from wordtide.queries.archive import YEAR, Archive
from wordtide.runtime import materialize

SEA_WORDS = "wave tide sail harbour anchor".split()
FARM_WORDS = "barn wheat plough meadow harvest".split()


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return Archive(spark, str(data_root / "sf0.01")).corpus("series", YEAR)


def test_label_model_beats_majority_class_baseline(corpus, store):
    rows = (
        labels.train_label_model(corpus, "series", store)
        .dropna(subset="series")
        .collect()
    )
    accuracy = fmean(row.series == row.predicted for row in rows)
    baseline_accuracy = max(Counter(row.series for row in rows).values()) / len(rows)
    assert accuracy > 5 * baseline_accuracy
    report = store.reopen().get(labels.get_label_model_name("series"))
    assert report["held_out_accuracy"] == pytest.approx(accuracy)
    assert report["commonest_label_accuracy"] == pytest.approx(baseline_accuracy)


def test_dating_model_beats_median_baseline(corpus, store):
    estimates_df = dating.train_dating_model(corpus, YEAR, store)
    rows = estimates_df.dropna(subset="known_year").collect()
    years = [row.known_year for row in rows]
    mae = fmean(abs(row.estimated_year - row.known_year) for row in rows)
    baseline_mae = fmean(np.abs(np.array(years) - median(years)))
    assert mae < 0.5 * baseline_mae
    assert all(min(years) <= row.estimated_year <= max(years) for row in rows)
    report = store.reopen().get(dating.DATING_MODEL)
    assert [report["held_out_error"], report["median_guess_error"]] == pytest.approx(
        [mae, baseline_mae]
    )
    assert rows_of(dating.train_dating_model(corpus, YEAR, store)) == rows_of(
        estimates_df
    )


def test_saved_models_score_new_documents(spark, store):
    fields = "year bigint, series string"
    rows = [("the wave tide", 1990, "Sea")] * 30 + [
        ("the barn wheat", 2020, "Farm")
    ] * 20
    train_corpus = make_corpus(spark, rows, fields)
    labels.train_label_model(train_corpus, "series", store)
    dating.train_dating_model(train_corpus, "year", store)

    new_corpus = make_corpus(
        spark, [("a barn", None), ("high tide", None), ("unheard", None)]
    )
    predictions_df = labels.predict_labels(new_corpus, "series", store.reopen())
    assert rows_of(predictions_df) == [("d0", "Farm"), ("d1", "Sea"), ("d2", "Sea")]
    estimates = dating.estimate_years(new_corpus, store.reopen()).collect()
    assert_same_rows(estimates, [("d0", 2020.0), ("d1", 1990.0), ("d2", 2002.0)])


def test_predictions_have_no_label_leakage(spark, store):
    fields = "year bigint, series string"
    one_labelled = make_corpus(
        spark, [("wave", 1990, "Sea"), ("wave", None, None)], fields
    )
    assert rows_of(
        labels.train_label_model(one_labelled, "series", store), "filename", "predicted"
    ) == [
        ("d0", None),
        ("d1", "Sea"),
    ]
    assert rows_of(dating.train_dating_model(one_labelled, "year", store)) == [
        ("d0", 1990, None),
        ("d1", None, 1990.0),
    ]
    two_labelled = make_corpus(
        spark, [("wave " * 99, 1990, "Sea"), ("barn " * 99, 2020, "Farm")], fields
    )
    assert rows_of(
        labels.train_label_model(two_labelled, "series", store), "series", "predicted"
    ) == [
        ("Farm", "Sea"),
        ("Sea", "Farm"),
    ]


def test_words_are_assigned_to_nearest_centroid(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = models.trend_shape_clusters(spark, data_dir).collect()
    assert_same_rows(rows, models.trend_shape_clusters(spark, data_dir).collect())

    query = (
        "SELECT word, list(rate ORDER BY air_date_year), first(air_date_year ORDER BY rate DESC, "
        "air_date_year) FROM yearly_rates WHERE all_uses >= 20 GROUP BY word ORDER BY word"
    )
    words, rates, peaks = zip(*select(data_dir, query))
    actual_words, clusters, distances, actual_peaks = zip(*sorted(rows))
    assert (actual_words, actual_peaks) == (words, peaks)
    assert set(clusters) == set(range(1, 9))

    rates = np.array(rates)
    assignments = np.array(clusters) - 1
    points = (rates - rates.mean(axis=1, keepdims=True)) / rates.std(
        axis=1, keepdims=True
    )
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(assignments)), assignments]
    )
    assert (centroid_distances.argmin(axis=1) == assignments).mean() >= 0.97


def test_cluster_count_is_capped_at_distinct_shape_count(spark):
    rows = [
        ("down down fall fall fall fall flat up", 2000),
        ("down fall up up up up up flat", 2001),
    ]
    actual = shapes.cluster_trend_shapes(
        make_corpus(spark, rows), "year", min_uses=1
    ).collect()
    assert_same_rows(
        actual, [("down", 1, 0.0, 2000), ("fall", 1, 0.0, 2000), ("up", 2, 0.0, 2001)]
    )


def test_empty_kmeans_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(shapes, "KMeans", lambda k, **kwargs: KMeans(k=2, **kwargs))
    rows = [
        (text, 2000 + i) for i, text in enumerate(["a a e", "b b e", "c c c", "d d d"])
    ]
    clusters_df = shapes.cluster_trend_shapes(
        make_corpus(spark, rows), "year", clusters=4, min_uses=1
    )
    assert {row.cluster_id for row in clusters_df.collect()} == {1, 2, 3, 4}


def test_recovers_synthetic_topics_and_their_shares(spark):
    rng = random.Random(5)
    doc_specs = (
        [(SEA_WORDS, 2000)] * 90
        + [(FARM_WORDS, 2000)] * 10
        + [(SEA_WORDS, 2001)] * 20
        + [(FARM_WORDS, 2001)] * 80
    )
    rows = [(" the ".join(rng.choices(words, k=20)), year) for words, year in doc_specs]
    trends = topics.compute_topic_trends(
        make_corpus(spark, rows), "year", 2, max_text_share=0.7
    ).collect()
    shares = {(frozenset(row.top_words.split()[:5]), row.year): row for row in trends}
    for (words, year), text_count in Counter(
        (frozenset(words), year) for words, year in doc_specs
    ).items():
        assert shares[words, year].texts == text_count
        assert shares[words, year].share == pytest.approx(text_count / 100, abs=0.05)


def test_topic_vocabulary_is_uncapped_and_texts_without_topic_are_reported(spark):
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    rows = (
        [(" ".join(words), 2000)] * 4
        + [("zzz", 2001)] * 3
        + [("lone", 2001), (None, 2002)]
    )
    trends_df = topics.compute_topic_trends(
        make_corpus(spark, rows), "year", 2, steps=1, max_text_share=1
    )
    text_counts_df = trends_df.groupBy("year", trends_df.topic_id.isNull()).sum("texts")
    assert len(words) > 20_000
    assert rows_of(text_counts_df) == [
        (2000, False, 4),
        (2001, False, 3),
        (2001, True, 1),
        (2002, True, 1),
    ]


def test_words_with_shared_contexts_are_related(spark):
    rng = random.Random(6)
    templates = [
        ("across {} today", SEA_WORDS),
        ("stormy {} ahead", SEA_WORDS),
        ("golden {} nearby", FARM_WORDS),
    ]
    texts = [
        template.format(rng.choice(words))
        for template, words in templates
        for _ in range(150)
    ]
    corpus = make_corpus(
        spark, [(text, 2000) for text in [*texts, "golden hay nearby"]]
    )
    related_df = related.find_related_words(
        materialize(related.build_word_vectors(corpus)), limit=4
    )
    pairs = rows_of(related_df, "word", "related_word")
    expected = [*permutations(SEA_WORDS, 2), *permutations(FARM_WORDS, 2)]
    assert [pair for pair in pairs if pair[0] in SEA_WORDS + FARM_WORDS] == sorted(
        expected
    )
    assert [
        related_word in FARM_WORDS for word, related_word in pairs if word == "hay"
    ] == [True] * 4


def test_probing_few_cells_achieves_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ASKERS_PER_TASK", 300)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16))[rng.choice([0] * 30 + [*range(60)], 3000)]
    vectors = normalize_rows(centroids + 0.6 * rng.normal(size=centroids.shape))
    names = map(str, range(len(vectors)))
    vectors_df = create_local_df(
        spark, zip(names, vectors.tolist()), "name string, vector array<double>"
    )
    rows = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df, 5, cell_size=50, probes=6
    ).collect()

    cosines = vectors @ vectors.T
    ground_truth = {
        (i, j) for i, row in enumerate(cosines) for j in np.argsort(-row)[1:6]
    }
    pairs = [(int(row.name), int(row.neighbour)) for row in rows]
    assert len(ground_truth.intersection(pairs)) >= 0.95 * len(ground_truth)
    assert [row.similarity for row in rows] == pytest.approx(
        [cosines[p] for p in pairs], abs=1e-5
    )


@pytest.mark.parametrize(("spread", "settings"), [(9, {}), (0.1, {"probes": 1})])
def test_finds_neighbours_outside_nearest_cells(spark, spread, settings):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(80, 32))[rng.choice(80, 600)]
    vectors = normalize_rows(centroids + spread * rng.normal(size=centroids.shape))
    vectors[:2], vectors[2:5] = 0, vectors[5]
    names = map(str, range(len(vectors)))
    vectors_df = create_local_df(
        spark, zip(names, vectors.tolist()), "name string, vector array<double>"
    )
    cosines = vectors @ vectors.T
    actual = np.full((len(vectors), 10), np.nan)
    np.fill_diagonal(cosines, -np.inf)
    rows = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df, 10, cell_size=10, **settings
    ).collect()
    for row in rows:
        actual[int(row.name), row.place - 1] = cosines[
            int(row.name), int(row.neighbour)
        ]

    assert len({(row.name, row.neighbour) for row in rows}) == len(rows)
    np.testing.assert_allclose(actual, -np.sort(-cosines)[:, :10], atol=2e-6)


def make_clustered_vectors(spark, count):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(200, 16))[rng.choice(200, count)]
    vectors = normalize_rows(centroids + 0.7 * rng.normal(size=centroids.shape))
    rows = zip(map(str, range(count)), vectors.tolist())
    return vectors, materialize(
        create_local_df(spark, rows, "name string, vector array<double>")
    )


def compute_exact_recall(search, vectors, k):
    top_k = (np.argsort(-vectors @ vector)[1 : k + 1] for vector in vectors)
    ground_truth = {
        (i, j) for i, neighbour_ids in enumerate(top_k) for j in neighbour_ids
    }
    pairs = [(int(row.name), int(row.neighbour)) for row in search.neighbours.collect()]
    assert len(pairs) == len(ground_truth)
    return len(ground_truth.intersection(pairs)) / len(ground_truth)


def test_calibrated_search_meets_recall_with_lower_probe_ratio_as_data_grows(spark):
    probe_ratios = []
    for count in (2000, 8000):
        vectors, vectors_df = make_clustered_vectors(spark, count)
        search = neighbours.find_calibrated_neighbours(
            vectors_df, vectors_df, 10, cell_size=50
        )
        assert search.recall >= neighbours.TARGET_RECALL
        assert compute_exact_recall(search, vectors, 10) == pytest.approx(
            search.recall, abs=0.03
        )
        probe_ratios.append(search.probes / search.cells)
    assert probe_ratios[1] < 0.6 * probe_ratios[0]


@pytest.mark.parametrize(("count", "target"), [(200, 0.95), (2000, 1)])
def test_search_is_exact_for_small_calibration_sample_or_full_recall_target(
    spark, count, target
):
    vectors, vectors_df = make_clustered_vectors(spark, count)
    search = neighbours.find_calibrated_neighbours(
        vectors_df, vectors_df, 5, target, cell_size=count // 8
    )
    assert (search.probes, search.cells) == (8, 8)
    assert compute_exact_recall(search, vectors, 5) == 1


def test_collect_sum_scales_task_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(matrices, "_NUMBERS_PER_TASK", 20)
    vectors_df = spark.range(60, numPartitions=12).selectExpr(
        "array(double(id), 1d) AS vector"
    )

    def summarize(rows):
        return np.tile([*rows.sum(axis=0), 1], 15)

    assert (
        matrices.collect_sum(vectors_df, summarize, numbers=120).tolist()
        == [1770, 60, 6] * 15
    )
    assert matrices.collect_sum(vectors_df.limit(0), summarize).size == 0


def test_blockwise_topic_inference_matches_single_block_result(monkeypatch):
    rng, size = np.random.default_rng(0), 30_000
    weights = topics._compute_word_weights(rng.gamma(1, 1, (50, 4)))
    word_ids = rng.integers(0, 50, size)
    counts = rng.integers(1, 4, size)
    entries = np.column_stack([np.arange(size) % 37 == 0, word_ids, counts])
    infer_block, block_sizes = topics._infer_block, []

    def infer_block_spy(weights, block):
        block_sizes.append(len(block))
        return infer_block(weights, block)

    monkeypatch.setattr(topics, "_infer_block", infer_block_spy)
    assert all(
        map(
            np.array_equal,
            topics._infer_topic_mixtures(weights, entries),
            infer_block(weights, entries),
        )
    )
    assert max(block_sizes) < 5000
