"""Pre-aggregated word counts per period, which serve simple trends without scanning documents.

Totals are additive, so they can be stored as partial aggregates, with deletions as negative rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wordtide.fields import named
from wordtide.functions.expressions import per_million, total
from wordtide.operators.blocks import join_records
from wordtide.operators.clustering import sum_by_sorted_ranges
from wordtide.operators.lookup import lookup

PERIOD_COLUMNS = ["time_measure", "bucket"]

_METRIC_COLUMNS = ("uses", "texts", "nwords")


@dataclass(frozen=True, eq=False)
class Totals:
    """Totals over all records for each of the time ``measures``. A null bucket is its own period.

    Attributes:
        word_parts: Partial aggregates of ``(time_measure, bucket, word_id, uses, texts)``.
        period_parts: Partial aggregates of ``(time_measure, bucket, texts, nwords)``, over all
            records.
        categories: Single-valued fields that both tables are also grouped by, each stored in its
            :func:`split_column`. A record has one value per category, so the totals can be rolled
            up to any subset of them.
    """

    measures: Sequence[str]
    word_parts: DataFrame
    period_parts: DataFrame
    categories: Sequence[str] = ()

    def can_group(self, fields: Sequence[str]) -> bool:
        """Return whether ``fields`` contains only categories and at most one time measure."""
        non_category_fields = {*fields} - {*self.categories}
        return len(non_category_fields) <= 1 and non_category_fields <= {*self.measures}

    def where(self, category: str, predicate: Callable[[Column], Column]) -> Totals:
        """Filter the totals to the records whose ``category`` value satisfies ``predicate``."""
        condition = predicate(named(split_column(category)))
        words = self.word_parts.where(condition)
        periods = self.period_parts.where(condition)
        return replace(self, word_parts=words, period_parts=periods)

    def word_sums(self, fields: Sequence[str]) -> DataFrame:
        """Return ``(word_id, *fields, uses, texts)``, for fields that :meth:`can_group` accepts."""
        return self._grouped(self.word_parts, fields, "word_id")

    def sizes(self, fields: Sequence[str]) -> DataFrame:
        """Return ``(*fields, texts, nwords)`` for each non-empty group."""
        return self._grouped(self.period_parts, fields)

    def words(self, by: Sequence[str] = ()) -> DataFrame:
        """Return occurrence and document counts per word, period and the ``by`` categories."""
        return merge_word_totals(self.word_parts, by)

    def periods(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the record count and total word count of each non-empty period."""
        return net(self.period_parts, grouping_columns(by))

    def rates(self, by: Sequence[str] = ()) -> DataFrame:
        """Return :meth:`words` with the period's ``nwords`` and the ``per_million`` rate added."""
        period_sizes = self.periods(by).drop("texts")
        joined_df = lookup(
            self.words(by), period_sizes, grouping_columns(by), null_matches=True
        )
        return joined_df.withColumn("per_million", per_million("uses", "nwords"))

    def _grouped(
        self, partials_df: DataFrame, fields: Sequence[str], *keys: str
    ) -> DataFrame:
        # Every measure covers each record exactly once, so any can be used if none is requested.
        measure = next(
            (name for name in fields if name in self.measures), self.measures[0]
        )
        column_to_field = {
            "bucket" if name == measure else split_column(name): name for name in fields
        }
        totals_df = net(
            partials_df.where(col("time_measure") == measure), [*keys, *column_to_field]
        )
        return totals_df.withColumnsRenamed(column_to_field)


def split_column(category: str) -> str:
    """Return the name of the totals column that holds a category's values."""
    return f"by_{category}"


def grouping_columns(categories: Sequence[str]) -> list[str]:
    """Return the grouping key: the period columns followed by one column per category."""
    return [*PERIOD_COLUMNS, *map(split_column, categories)]


def compute_deltas(
    records: DataFrame,
    counts: DataFrame,
    measures: Sequence[str],
    categories: Sequence[str],
    sign: int = 1,
) -> DataFrame:
    """Compute the deltas to the totals for records and their ``(doc_id, w1, uses)`` counts.

    Use ``sign=-1`` for deletions. The output has the schema of ``Totals.word_parts``. A row with a
    null ``word_id`` represents the record itself.
    """
    aliases = {name: f"field{i}" for i, name in enumerate([*measures, *categories])}
    dimensions_df = records.select(
        "doc_id", *(named(name).alias(alias) for name, alias in aliases.items())
    )
    combined_df = join_records(counts, dimensions_df).unionByName(
        dimensions_df, allowMissingColumns=True
    )
    periods = (
        struct(lit(name).alias("time_measure"), col(aliases[name]).alias("bucket"))
        for name in measures
    )
    return combined_df.select(
        inline(array(*periods)),
        *(
            col(aliases[category]).alias(split_column(category))
            for category in categories
        ),
        col("w1").alias("word_id"),
        (sign * zeroifnull("uses")).alias("uses"),
        lit(sign).cast("long").alias("texts"),
    )


def aggregate_by_period(deltas: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`compute_deltas` into ``Totals.period_parts`` rows."""
    record_count = total(when(isnull("word_id"), col("texts")))
    grouped = deltas.groupBy(*map(named, grouping_columns(categories)))
    return grouped.agg(record_count.alias("texts"), F.sum("uses").alias("nwords"))


def net(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial aggregates by ``keys`` and drop the rows whose metrics all net to zero."""
    metric_cols = [name for name in partials_df.columns if name in _METRIC_COLUMNS]
    totals_df = partials_df.groupBy(*map(named, keys)).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    return totals_df.where(greatest(*map(F.abs, metric_cols)) > 0)


def merge_word_totals(partials_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute the :func:`net` totals per word and period, materialized in sorted word ranges."""
    metric_cols = ["uses", "texts"]
    projected_df = partials_df.select(
        *map(named, grouping_columns(categories)), "word_id", *metric_cols
    )
    totals_df = sum_by_sorted_ranges(projected_df, ("word_id", "bucket"), metric_cols)
    return totals_df.where(greatest(*map(F.abs, metric_cols)) > 0)
