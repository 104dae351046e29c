"""Analyses of how word usage changes over time."""

from __future__ import annotations

import math
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wordtide.functions.dates import MONTH, bucket_ordinal
from wordtide.functions.expressions import (
    array_sum,
    exact_product,
    collection_literal,
    per_million,
    total,
)
from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import lookup
from wordtide.operators.matrices import sum_matrices
from wordtide.runtime import materialize, register_pickle_by_value
from wordtide.studies.timeline import Timeline, filter_plausible_years

register_pickle_by_value(__name__)

# Relative threshold below which a difference of sums is treated as floating-point rounding error.
_CANCELLATION_TOLERANCE = 1e-14


def trend_standard_errors(corpus: Corpus, year: str, min_uses: int = 100) -> DataFrame:
    """Compute the standard error of each common word's yearly rate, clustered by document.

    A single outlier document therefore widens the error instead of looking like a trend. The
    squared residuals are expanded into sums over documents containing the word, which keeps the
    intermediate data sparse. Only the result has a row for every common word in every year with
    at least two documents.
    """
    uses = col("uses").cast("double")
    doc_length = col("nwords").cast("double")
    moments = materialize(
        corpus.counts([1], year, "nwords")
        .groupBy(col("w1").alias("word"), year)
        .agg(
            F.sum("uses").alias("hits"),
            F.sum(uses * uses).alias("hits_squared"),
            F.sum(uses * doc_length).alias("hits_by_length"),
        )
    )
    year_stats = materialize(
        corpus.documents(year, "nwords")
        .where(col(year).isNotNull() & (doc_length > 0))
        .groupBy(year)
        .agg(
            count("*").alias("texts"),
            F.sum("nwords").alias("nwords"),
            F.sum(doc_length * doc_length).alias("length_squared"),
        )
        .where(col("texts") >= 2)
    )
    common_words = (
        moments.groupBy("word").agg(F.sum("hits").alias("uses")).where(uses >= min_uses)
    )
    exploded_years = explode(year_stats.agg(collect_list(year)).scalar()).alias(year)
    grid = lookup(common_words.select("word", exploded_years), year_stats, year)

    rate = col("hits") / doc_length
    num_texts = col("texts")
    hits_squared = col("hits_squared")
    residual_ss = (
        hits_squared
        - 2 * rate * col("hits_by_length")
        + rate * rate * col("length_squared")
    )
    residual_ss = when(
        residual_ss > _CANCELLATION_TOLERANCE * hits_squared, residual_ss
    ).otherwise(0.0)
    return (
        grid.join(moments, ["word", year], "left")
        .fillna(0)
        .select(
            "word",
            year,
            "hits",
            per_million("hits", "nwords").alias("per_million"),
            per_million(
                sqrt(num_texts / (num_texts - 1) * residual_ss), "nwords"
            ).alias("std_error"),
        )
    )


def rising_and_falling_words(
    corpus: Corpus, year: str, min_uses: int = 20
) -> DataFrame:
    """Fit a linear trend to each common word's yearly rate, weighting years by word count.

    ``slope`` is in occurrences per million words per year, and null with fewer than two years.
    """
    timeline = Timeline.of(corpus, year)
    total_words = sum(timeline.nwords)
    weighted_year_sum = sum(
        period * nwords for period, nwords in zip(timeline.periods, timeline.nwords)
    )
    offsets = [
        (period * total_words - weighted_year_sum) / total_words
        for period in timeline.periods
    ]
    sum_of_squares = math.fsum(
        nwords * offset**2 for nwords, offset in zip(timeline.nwords, offsets)
    )
    cross_products = zip_with(
        "by_period",
        collection_literal(offsets, "array<double>"),
        lambda uses, x: uses * x,
    )
    return timeline.common_words(min_uses).select(
        "word",
        "uses",
        per_million("uses", lit(total_words)).alias("per_million"),
        per_million(array_sum(cross_products), lit(sum_of_squares)).alias("slope"),
    )


def correlated_words(
    corpus: Corpus, year: str, word: str, min_uses: int = 20
) -> DataFrame:
    """Compute the Pearson correlation of each common word's yearly rates with those of ``word``.

    The correlation is null if either series is constant.
    """
    timeline = Timeline.of(corpus, year)
    rates = materialize(
        timeline.words.select("word", "uses", timeline.shares.alias("rates"))
    )
    candidates = rates.where((col("word") != word) & (col("uses") >= min_uses))
    target_rates = [
        rate for row in rates.where(col("word") == word).collect() for rate in row.rates
    ]
    if len(set(target_rates)) < 2:
        return candidates.select(
            "word", "uses", lit(None).cast("double").alias("correlation")
        )

    deviations = [rate - fmean(target_rates) for rate in target_rates]
    unit_vector = collection_literal(
        [value / math.hypot(*deviations) for value in deviations], "array<double>"
    )
    centred = transform("rates", lambda rate: rate - col("mean"))
    dot_product = array_sum(zip_with(centred, unit_vector, lambda x, y: x * y))
    norm = sqrt(array_sum(transform(centred, lambda value: value * value)))
    correlation = when(array_min("rates") < array_max("rates"), dot_product / norm)
    with_mean = candidates.withColumn(
        "mean", array_sum(col("rates")) / len(target_rates)
    )
    return with_mean.select("word", "uses", correlation.alias("correlation"))


def word_bursts(
    corpus: Corpus, month: str, factor: int = 10, min_uses: int = 3, min_texts: int = 2
) -> DataFrame:
    """Find runs of consecutive months where a word reaches ``factor`` times its overall rate.

    ``month`` is a month bucket, so each word's window partition has at most one row per month.
    """
    corpus = corpus.where(month, lambda value: value.isNotNull())
    month_sizes = materialize(corpus.lengths(month).drop("texts"))
    monthly_counts = (
        corpus.word_uses(month, texts=True)
        .withColumn("all_uses", F.sum("uses").over(Window.partitionBy("word")))
        .where((col("uses") >= min_uses) & (col("texts") >= min_texts))
    )
    total_words = month_sizes.agg(F.sum("nwords")).scalar()
    burst_months = lookup(monthly_counts, month_sizes, month).where(
        exact_product(col("uses"), total_words)
        >= exact_product(factor * col("all_uses"), col("nwords"))
    )
    word_window = Window.partitionBy("word").orderBy(month)
    burst_id = bucket_ordinal(col(month), MONTH) - row_number().over(word_window)
    return (
        burst_months.withColumn("stretch", burst_id)
        .groupBy("word", "stretch")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("uses").alias("uses"),
            min_by(month, struct(-col("uses"), month)).alias("peak_month"),
        )
        .drop("stretch")
    )


def seasonal_profile(
    corpus: Corpus, month_of_year: str, min_uses: int = 24
) -> DataFrame:
    """Return each common word's rate per calendar month and its ``lift`` over the overall rate."""
    timeline = Timeline.of(corpus, month_of_year, bounds=(1, 12))
    monthly_stats = arrays_zip(
        timeline.period_array.alias(month_of_year),
        col("by_period").alias("uses"),
        timeline.shares.alias("share"),
    )
    baseline_share = try_divide("uses", lit(sum(timeline.nwords))).alias("usual_share")
    return (
        timeline.common_words(min_uses)
        .select("word", baseline_share, inline(monthly_stats))
        .select(
            "word",
            month_of_year,
            "uses",
            (col("share") * 1e6).alias("per_million"),
            (col("share") / col("usual_share")).alias("lift"),
        )
    )


def year_divergence(corpus: Corpus, year: str) -> DataFrame:
    """Return the Jensen-Shannon divergence of word usage, in bits, for every pair of years.

    Each task accumulates its words into a year-by-year matrix, which avoids generating a row per
    word and year pair.
    """
    timeline = Timeline.of(corpus, year)
    num_years = max(len(timeline.periods), 1)
    cells = sum_matrices(timeline.words.select(timeline.shares), _compute_year_overlaps)
    cell = col("cell")
    is_count = col("cell") < num_years * num_years
    year1, year2 = (
        get(timeline.period_array, (index % num_years).cast("int"))
        for index in (floor(cell / num_years), cell)
    )
    divergence = 1 - F.sum(when(~is_count, col("value")))
    return (
        cells.groupBy(year1.alias("year1"), year2.alias("year2"))
        .agg(
            F.sum(when(is_count, col("value"))).cast("long").alias("shared_words"),
            greatest(divergence, lit(0.0)).alias("divergence"),
        )
        .where(col("year1") < col("year2"))
    )


def _compute_year_overlaps(shares: np.ndarray) -> np.ndarray:
    """Return each year pair's shared word count and contribution to ``1 - divergence``."""
    num_years = shares.shape[1]
    overlaps = np.zeros((2, num_years, num_years))
    for i in range(num_years):
        nonzero_rows = shares[shares[:, i] > 0]
        current = nonzero_rows[:, [i]]
        later = nonzero_rows[:, i + 1 :]
        overlap_terms = _xlog2x(current + later) - _xlog2x(current) - _xlog2x(later)
        overlaps[:, i, i + 1 :] = (later > 0).sum(axis=0), overlap_terms.sum(axis=0) / 2
    return overlaps


def _xlog2x(values: np.ndarray) -> np.ndarray:
    return values * np.log2(values, where=values > 0, out=np.zeros_like(values))


def word_context_shift(
    corpus: Corpus, year: str, late_from: int = 2010, min_uses: int = 20
) -> DataFrame:
    """Compute the cosine similarity of each word's neighbour counts in the early and late periods.

    The late period starts in ``late_from``. A low ``similarity`` suggests a change in meaning. It
    is null if the word has no neighbours in one of the periods.
    """
    corpus = filter_plausible_years(corpus, year).with_field(
        "late", col(year) >= late_from
    )
    period_sums = [
        total(when(~col("late"), col("uses"))).alias("early_uses"),
        total(when(col("late"), col("uses"))).alias("late_uses"),
    ]
    word_counts = corpus.word_uses("late").groupBy("word").agg(*period_sums)
    bigram_counts = corpus.totals(2, "late").groupBy("w1", "w2").agg(*period_sums)

    early_uses = col("early_uses").cast("double")
    late_uses = col("late_uses").cast("double")
    norm_product = sqrt(F.sum(early_uses * early_uses) * F.sum(late_uses * late_uses))
    similarities = (
        bigram_counts.withColumn("word", explode(array("w1", "w2")))
        .groupBy("word")
        .agg(
            try_divide(F.sum(early_uses * late_uses), norm_product).alias("similarity")
        )
    )
    common_words = word_counts.where(least("early_uses", "late_uses") >= min_uses)
    return common_words.join(similarities, "word", "left")
