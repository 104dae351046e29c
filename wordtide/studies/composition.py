"""Corpus composition statistics, and trends adjusted for changes in composition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    grouping,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from wordtide.functions.expressions import collection_literal, per_million
from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import lookup
from wordtide.operators.matrices import matrix_to_list_array, to_matrix
from wordtide.operators.ranking import add_row_numbers
from wordtide.runtime import materialize, scratch_table, register_pickle_by_value
from wordtide.studies.timeline import filter_plausible_years

register_pickle_by_value(__name__)

# Up to this many strata, a word's counts are packed into one row and fitted within a single task.
MAX_DENSE_STRATA = 1000


def corpus_size_cube(
    corpus: Corpus, series: str, year: str, genre: str, speaker: str
) -> DataFrame:
    """Count texts, words and speakers for all grouping sets of series, year and multi-valued genre.

    ``by_series``, ``by_year`` and ``by_genre`` flag the grouped dimensions. Each record is included
    once per genre and once without a genre, so totals across genres do not double-count it.
    """
    documents = corpus.documents(series, year, speaker, "nwords").withColumn(
        "by_genre", lit(False)
    )
    genre_rows = corpus.documents(series, year, genre, speaker, "nwords")
    combined = genre_rows.withColumn("by_genre", lit(True)).unionByName(
        documents, allowMissingColumns=True
    )
    grouping_sets = [
        ["by_genre", genre, *dims] for dims in ([series, year], [series], [year], [])
    ]
    cube = combined.groupingSets(grouping_sets, "by_genre", genre, series, year).agg(
        (grouping(series) == 0).alias("by_series"),
        (grouping(year) == 0).alias("by_year"),
        count("*").alias("texts"),
        F.sum("nwords").alias("nwords"),
        count_distinct(speaker).alias("speakers"),
    )
    return cube.select(
        "by_series",
        "by_year",
        "by_genre",
        series,
        year,
        genre,
        "texts",
        "nwords",
        "speakers",
    )


def composition_adjusted_trend(
    corpus: Corpus,
    year: str,
    stratum: str,
    min_uses: int = 100,
    passes: int = 20,
    max_dense_strata: int = MAX_DENSE_STRATA,
) -> DataFrame:
    """Return each common word's yearly rate, standardized to a constant distribution of strata.

    A word can appear to rise only because a series that uses it heavily has grown. Its counts are
    modelled as cell size * year effect * stratum effect using iterative proportional fitting.
    ``adjusted`` is the year effect evaluated at the corpus-wide distribution of strata.
    """
    corpus = filter_plausible_years(corpus, year)
    column_mapping = {year: "year", stratum: "stratum"}
    sizes = corpus.lengths(year, stratum).where(col("nwords") > 0).drop("texts")
    sizes = materialize(sizes.withColumnsRenamed(column_mapping))
    strata = add_row_numbers(
        sizes.select("stratum").distinct(), ["stratum"], "stratum_no"
    )

    def encode_strata(df: DataFrame) -> DataFrame:
        return lookup(df, strata, "stratum", null_matches=True).drop("stratum")

    uses = encode_strata(
        corpus.word_uses(year, stratum).withColumnsRenamed(column_mapping)
    )
    year_sizes = dict(sorted(sizes.groupBy("year").agg(F.sum("nwords")).collect()))
    fit = _fit_with_broadcast if strata.count() <= max_dense_strata else _fit_with_joins
    fitted = fit(uses, encode_strata(sizes), list(year_sizes), min_uses, passes)
    nwords = collection_literal(year_sizes, "map<string,bigint>")[
        col("year").cast("string")
    ]
    return fitted.select(
        "word",
        col("year").alias(year),
        per_million("uses", nwords).alias("per_million"),
        (col("adjusted") * 1e6).alias("adjusted"),
    )


def _fit_with_broadcast(
    uses: DataFrame, sizes: DataFrame, years: list[int], min_uses: int, passes: int
) -> DataFrame:
    """Fit words in vectorized Arrow batches against a broadcast year-by-stratum size matrix."""
    cells = sizes.collect()
    size_matrix = np.zeros(
        (len(years), max((cell.stratum_no for cell in cells), default=0))
    )
    for cell in cells:
        size_matrix[years.index(cell.year), cell.stratum_no - 1] = cell.nwords
    broadcast_sizes = uses.sparkSession.sparkContext.broadcast(size_matrix)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            year_margins, stratum_margins = np.hsplit(
                to_matrix(batch["margins"]), [len(years)]
            )
            adjusted = _iterative_proportional_fit(
                year_margins, stratum_margins, broadcast_sizes.value, passes
            )
            columns = [
                batch["word"],
                matrix_to_list_array(year_margins),
                matrix_to_list_array(adjusted),
            ]
            yield pa.record_batch(columns, names=["word", "uses", "adjusted"])

    year_array = collection_literal(years, "array<bigint>")
    margin_indices = array(
        array_position(year_array, col("year")), col("stratum_no") + len(years)
    )
    dense_margins = transform(
        sequence(lit(1), lit(sum(size_matrix.shape))),
        lambda index: coalesce(col("margins")[index], lit(0)),
    )
    return (
        uses.select("word", "uses", explode(margin_indices).alias("place"))
        .groupBy("word", "place")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("word")
        .agg(
            F.sum(when(col("place") <= len(years), col("uses"))).alias("uses"),
            map_from_entries(collect_list(struct("place", "uses"))).alias("margins"),
        )
        .where(col("uses") >= min_uses)
        .select("word", dense_margins.alias("margins"))
        .mapInArrow(
            fit_batches, "word string, uses array<bigint>, adjusted array<double>"
        )
        .select(
            "word", inline(arrays_zip(year_array.alias("year"), "uses", "adjusted"))
        )
    )


def _iterative_proportional_fit(
    year_margins: np.ndarray,
    stratum_margins: np.ndarray,
    size_matrix: np.ndarray,
    passes: int,
) -> np.ndarray:
    def safe_divide(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.divide(
            observed, expected, where=expected > 0, out=np.zeros(observed.shape)
        )

    year_effects = np.zeros(year_margins.shape)
    stratum_effects = np.ones(stratum_margins.shape)
    for _ in range(passes):
        year_effects = safe_divide(year_margins, stratum_effects @ size_matrix.T)
        stratum_effects = safe_divide(stratum_margins, year_effects @ size_matrix)
    return (
        year_effects
        * (stratum_effects @ size_matrix.sum(axis=0) / size_matrix.sum())[:, None]
    )


def _fit_with_joins(
    uses: DataFrame, sizes: DataFrame, years: list[int], min_uses: int, passes: int
) -> DataFrame:
    """Run the fit with joins for any number of strata, using one row per observed word and stratum.

    Only the year dimension is stored in arrays. A stratum that lacks the word has an effect of 0
    after the first iteration, so it needs no row.
    """
    year_array = collection_literal(years, "array<bigint>")
    year_indices = range(len(years))

    def sum_by_year(column: str) -> Column:
        sums = (
            F.sum(when(col("year") == year, col(column)).otherwise(0)) for year in years
        )
        return array(*sums)

    def compute_year_effects(expected: Column) -> Column:
        return zip_with(
            "uses",
            expected,
            lambda observed, fitted: zeroifnull(try_divide(observed, fitted)),
        )

    uses = materialize(uses)
    [(year_sizes,)] = sizes.agg(sum_by_year("nwords")).collect()
    words = uses.groupBy("word").agg(
        F.sum("uses").alias("all"), sum_by_year("uses").alias("uses")
    )
    words = materialize(words.where(col("all") >= min_uses).drop("all"))
    stratum_sizes = materialize(
        sizes.groupBy("stratum_no").agg(sum_by_year("nwords").alias("sizes"))
    )
    cells = uses.groupBy("word", "stratum_no").agg(F.sum("uses").alias("stratum_uses"))
    cells = materialize(lookup(cells, stratum_sizes, "stratum_no"))

    expected = words.withColumn(
        "expected", collection_literal(year_sizes, "array<double>")
    )
    for _ in range(passes):
        effects = expected.select(
            "word", compute_year_effects(col("expected")).alias("effects")
        )
        expected_stratum_uses = sum(
            col("sizes")[i] * col("effects")[i] for i in year_indices
        )
        weighted = lookup(cells, effects, "word").withColumn(
            "effect", zeroifnull(try_divide("stratum_uses", expected_stratum_uses))
        )
        sums = (F.sum(col("sizes")[i] * col("effect")) for i in year_indices)
        expected = weighted.groupBy("word").agg(array(*sums).alias("expected"))
        expected = scratch_table(expected.join(words, "word").join(effects, "word"))

    mean_effect = sum(col("expected")[i] for i in year_indices) / sum(year_sizes)
    adjusted = transform("effects", lambda effect: effect * mean_effect).alias(
        "adjusted"
    )
    yearly_stats = arrays_zip(year_array.alias("year"), "uses", adjusted)
    return expected.select("word", inline(yearly_stats))
