"""Estimation of a text's year from its words, for records without a plausible date."""

from __future__ import annotations

import logging
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from wordtide.functions.expressions import array_sum, collection_literal
from wordtide.models.evidence import (
    ALL_FOLDS,
    WEIGHT_UNIT,
    learn_weights,
    select_fold_model,
    score_labels,
    count_texts_by_word_and_label,
)
from wordtide.operators.corpus import Corpus
from wordtide.runtime import materialize
from wordtide.sources.store import Store
from wordtide.studies.timeline import PLAUSIBLE_YEAR_RANGE

log = logging.getLogger(__name__)

DATING_MODEL = "dating_model"

# Word usage changes slowly, so each text also counts towards this many years on either side.
NEARBY_YEARS = 2

_PRIOR_TYPE = "struct<mean:double,first:double,last:double>"


def train_dating_model(corpus: Corpus, year_col: str, store: Store) -> DataFrame:
    """Train and store a model, and return ``(filename, known_year, estimated_year)``.

    Every record with words gets a row, and dated records get out-of-fold estimates. Their mean
    absolute error is stored with the model, along with that of a median-year baseline.
    """
    label = when(col(year_col).between(*PLAUSIBLE_YEAR_RANGE), col(year_col))
    known_year = col("known_year")
    non_empty = corpus.where("nwords", lambda nwords: nwords > 0)
    records = non_empty.documents("filename", year_col).select(
        "filename", label.alias("known_year")
    )
    year_counts = Counter(dict(records.dropna().groupBy(known_year).count().collect()))

    nearby_years = sequence(col("label") - NEARBY_YEARS, col("label") + NEARBY_YEARS)
    text_counts = count_texts_by_word_and_label(corpus, year_col, label).withColumn(
        "label", explode(nearby_years)
    )
    weights = materialize(
        learn_weights(text_counts, labels_per_text=2 * NEARBY_YEARS + 1)
    )

    leave_one_out_priors = {
        year: _compute_year_prior(year_counts - Counter([year])) for year in year_counts
    }
    prior = coalesce(
        collection_literal(leave_one_out_priors, f"map<string,{_PRIOR_TYPE}>")[
            known_year.cast("string")
        ],
        collection_literal(_compute_year_prior(year_counts), _PRIOR_TYPE),
    )
    scores = score_labels(corpus, weights, select_fold_model(label), year_col)
    estimates = materialize(_estimate_from_scores(records, scores, prior))
    [(held_out_error, baseline_error)] = estimates.agg(
        avg(F.abs(col("estimated_year") - known_year)),
        avg(F.abs(lit(_median_year(year_counts)) - known_year)),
    ).collect()
    report = {
        "dated": year_counts.total(),
        "prior": _compute_year_prior(year_counts),
        "held_out_error": held_out_error,
        "median_guess_error": baseline_error,
    }
    log.info("Model of %s: %s", year_col, report)
    with store.transaction():
        store.replace({DATING_MODEL: weights.where(col("model") == ALL_FOLDS)})
        store.set(DATING_MODEL, report)
    return estimates


def estimate_years(corpus: Corpus, store: Store) -> DataFrame:
    """Apply the stored model to any corpus and return ``(filename, estimated_year)``."""
    prior = collection_literal(store.get(DATING_MODEL)["prior"], _PRIOR_TYPE)
    scores = score_labels(corpus, store.read(DATING_MODEL), lit(ALL_FOLDS))
    return _estimate_from_scores(corpus.documents("filename"), scores, prior)


def _compute_year_prior(year_counts: Counter[int]) -> dict[str, float]:
    """Return the mean, first and last year of the dated texts, or ``{}`` if there are none."""
    if not year_counts:
        return {}
    mean = (
        sum(year * count for year, count in year_counts.items()) / year_counts.total()
    )
    return {"mean": mean, "first": min(year_counts), "last": max(year_counts)}


def _median_year(year_counts: Counter[int]) -> int | None:
    sorted_years = sorted(year_counts)
    cumulative_counts = accumulate(year_counts[year] for year in sorted_years)
    return next(
        (
            year
            for year, count in zip(sorted_years, cumulative_counts)
            if 2 * count >= year_counts.total()
        ),
        None,
    )


def _estimate_from_scores(
    records: DataFrame, scores: DataFrame, prior: Column
) -> DataFrame:
    """Add ``estimated_year``, the likelihood-weighted mean year clamped to the known range."""
    candidates = scores.groupBy("filename").agg(
        F.max("score").alias("best"),
        sort_array(collect_list(struct("label", "score"))).alias("years"),
    )

    def likelihood(candidate: Column) -> Column:
        return exp((candidate.score - col("best")) * WEIGHT_UNIT)

    weighted_sum = array_sum(
        transform("years", lambda candidate: candidate.label * likelihood(candidate))
    )
    mean = (weighted_sum / array_sum(transform("years", likelihood))).alias("mean")
    clamped = least(
        greatest(coalesce("mean", prior["mean"]), prior["first"]), prior["last"]
    )
    joined = records.join(candidates.select("filename", mean), "filename", "left")
    return joined.withColumn("estimated_year", clamped).drop("mean")
