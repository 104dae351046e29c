"""Per-word count time series over a short, fixed range of periods, such as plausible years."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    zip_with,
)

from wordtide.functions.expressions import collection_literal
from wordtide.operators.corpus import Corpus

# Years outside this range are treated as cataloguing errors.
PLAUSIBLE_YEAR_RANGE = (1900, 2100)


def filter_plausible_years(corpus: Corpus, year: str) -> Corpus:
    """Filter the corpus to records whose year is within ``PLAUSIBLE_YEAR_RANGE``."""
    return corpus.where(year, lambda value: value.between(*PLAUSIBLE_YEAR_RANGE))


@dataclass(frozen=True)
class Timeline:
    """Dense per-word counts over the non-empty periods of a corpus.

    Attributes:
        periods: The periods in ascending order. Their number is bounded by the requested range.
        nwords: The total word count of the corpus in each period.
        words: ``(word, uses, by_period)``, where ``by_period`` has one count per period,
            including zeros.
    """

    periods: list[int]
    nwords: list[int]
    words: DataFrame

    @classmethod
    def of(
        cls, corpus: Corpus, field: str, bounds: tuple[int, int] = PLAUSIBLE_YEAR_RANGE
    ) -> Timeline:
        """Build a timeline from the records whose ``field`` is within ``bounds`` (inclusive)."""
        corpus = corpus.where(field, lambda value: value.between(*bounds))
        period_sizes = sorted(corpus.lengths(field).where(col("nwords") > 0).collect())
        periods = [row[field] for row in period_sizes]
        sparse_counts = (
            corpus.word_uses(field)
            .groupBy("word")
            .agg(
                F.sum("uses").alias("uses"),
                map_from_entries(collect_list(struct(field, "uses"))).alias("found"),
            )
        )
        dense_counts = transform(
            collection_literal(periods, "array<bigint>"),
            lambda period: coalesce(col("found")[period], lit(0)),
        )
        words = sparse_counts.select("word", "uses", dense_counts.alias("by_period"))
        return cls(periods, [row.nwords for row in period_sizes], words)

    @property
    def period_array(self) -> Column:
        return collection_literal(self.periods, "array<bigint>")

    @property
    def shares(self) -> Column:
        """A word's relative frequency in each period. Equal ratios yield identical floats."""
        nwords = collection_literal(self.nwords, "array<bigint>")
        return zip_with("by_period", nwords, lambda uses, size: uses / size)

    def common_words(self, min_uses: int) -> DataFrame:
        return self.words.where(col("uses") >= min_uses)
