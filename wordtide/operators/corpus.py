"""The corpus interface: catalog records and their n-gram counts, used by searches and studies.

``TextCorpus`` computes counts directly from the texts, and ``IndexedCorpus`` reads a stored index.
Both return the same results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial, reduce
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    count,
    exists,
    explode,
    explode_outer,
    isnull,
    lower,
    when,
)
from pyspark.sql.types import ArrayType

from wordtide.fields import named
from wordtide.functions.expressions import collection_literal
from wordtide.operators.lookup import lookup
from wordtide.operators.ngrams import gram, word_columns
from wordtide.operators.sieve import NgramBloomFilter, fingerprint
from wordtide.operators.totals import Totals

# A phrase, as the accepted spellings of each of its words. In a pattern, None is a wildcard.
Spellings = tuple[frozenset[str], ...]
Pattern = Sequence[Collection[str] | None]


class Link(NamedTuple):
    """A lookup table that adds fields to records, with ``anchor`` as the join key."""

    table: DataFrame
    anchor: str
    many: bool


@dataclass(frozen=True, eq=False)
class Corpus(ABC):
    """Catalog records with their fields and their word and phrase counts.

    Attributes:
        records: One row per catalog record, with ``filename``, ``nwords`` (0 if none) and fields.
        words: The vocabulary. Out-of-vocabulary tokens are excluded from counts and ``nwords``.
        mode: The tokenization mode of the texts, which is also applied to search phrases.
        links: The lookup table for each field that is not a column of ``records``.
        stored_totals: Precomputed totals for exactly these records, if available.
        word_forms: The vocabulary stored by its ``lowercase`` column, if available.
    """

    records: DataFrame
    words: DataFrame
    mode: str
    links: Mapping[str, Link]
    _: KW_ONLY
    stored_totals: Totals | None = None
    word_forms: DataFrame | None = None

    # The column of ``records`` that is the cheapest unique key.
    key: ClassVar[str]
    # The column of ``words`` that identifies a word in the counts.
    word_key: ClassVar[str]

    def words_with_lowercase(self) -> DataFrame:
        """Return the vocabulary with a ``lowercase`` column to filter or join on."""
        if self.word_forms is None:
            return self.words.withColumn("lowercase", lower("word"))
        return self.word_forms

    def link(self, table: DataFrame, anchor: str, many: bool = False) -> Self:
        """Expose a table's non-key columns as fields; ``many`` allows several rows per anchor."""
        new_links = {
            name: Link(table, anchor, many) for name in table.columns if name != anchor
        }
        return replace(self, links={**self.links, **new_links})

    def with_field(self, name: str, value: Column, *sources: str) -> Self:
        """Add a field, such as a decade, computed from ``records`` and the linked ``sources``."""
        records = reduce(self._attach, sources, self.records)
        return self._with_records(records.withColumn(name, value))

    def where(self, field: str, predicate: Callable[[Column], Column]) -> Self:
        """Keep records with any value that satisfies ``predicate``, without duplicating them."""
        condition = predicate(named(field))
        if self._is_list(field):
            filtered = self.records.where(
                exists(named(field), lambda value: predicate(value))
            )
        elif self._is_multi_valued(field):
            filtered = self.records.join(
                self._pairs(field).where(condition), self.key, "left_semi"
            )
        else:
            filtered = self._attach(self.records, field).where(condition)
        return self._with_records(filtered)

    def among(self, field: str, values: DataFrame) -> Self:
        """Keep records with a :meth:`documents` value in ``values``, using a null-safe join."""
        semi_join = partial(
            lookup, table=values, on=field, how="left_semi", null_matches=True
        )
        if self._is_multi_valued(field):
            keys = semi_join(self.documents(self.key, field))
            return self._with_records(self.records.join(keys, self.key, "left_semi"))
        return self._with_records(semi_join(self._attach(self.records, field)))

    def id_columns(self, fields: Iterable[str]) -> list[str]:
        """Return the cheapest grouping columns for ``fields``: their ids, where available."""
        return list(fields)

    def with_labels(self, rows: DataFrame, fields: Iterable[str]) -> DataFrame:
        """Decode the :meth:`id_columns` of ``fields`` back to their values."""
        return rows

    def with_ids(self, rows: DataFrame, fields: Iterable[str]) -> DataFrame:
        """Encode fields as :meth:`id_columns`. Nulls are kept; unknown values may be dropped."""
        return rows

    def documents(self, *fields: str, also_null: Collection[str] = ()) -> DataFrame:
        """Return the given fields of every record.

        A record appears once for each distinct value of a multi-valued field, or once with null
        if it has none. For the fields in ``also_null``, every record gets null as an extra value,
        which stands for "any".
        """
        rows, fields = self.records, list(dict.fromkeys(fields))
        joined_fields = [
            name
            for name in fields
            if self._is_multi_valued(name) and not self._is_list(name)
        ]
        for field in fields:
            if field in joined_fields:
                rows = rows.join(
                    self._pairs(field, field in also_null), self.key, "left"
                )
            elif not self._is_list(field):
                rows = self._attach(rows, field)
        for field in fields:
            if self._is_list(field) or (
                field in also_null and field not in joined_fields
            ):
                rows = self._spread(rows, field, field in also_null)
        return rows.select(*map(named, fields))

    def lengths(self, *fields: str) -> DataFrame:
        """Return ``(*fields, texts, nwords)``: the record count and total word count per group."""
        id_cols = self.id_columns(fields)
        groups = self.documents(*id_cols, "nwords").groupBy(*map(named, id_cols))
        sums = groups.agg(count("*").alias("texts"), F.sum("nwords").alias("nwords"))
        return self.with_labels(sums, fields)

    def counts(
        self, levels: Sequence[int], *fields: str, as_gram: bool = False
    ) -> DataFrame:
        """Return ``(*fields, n, w1, ..., uses)`` with one row per record and phrase.

        ``as_gram`` returns the words as a single space-separated ``gram`` column.
        """
        if as_gram:
            return self._gram_counts(levels, *fields)
        return self._spelled(self._coded_counts(levels, *fields), max(levels))

    def totals(
        self,
        n: int,
        *fields: str,
        texts: bool = False,
        sieve: NgramBloomFilter | None = None,
    ) -> DataFrame:
        """Return ``(w1, ..., wn, *fields, uses)``: each phrase's count per group it occurs in.

        ``texts`` adds the number of records that contain it. ``sieve`` is a Bloom filter applied
        before aggregation; it also adds the ``fingerprint`` used to refine the filter.
        """
        id_cols = self.id_columns(fields)
        rows = (
            self._coded_counts([n], *id_cols)
            if texts
            else self._coded_uses(n, *id_cols)
        )
        agg_exprs = [F.sum("uses").alias("uses")]
        if texts:
            agg_exprs.append(count("*").alias("texts"))
        if sieve:
            rows = sieve.sift(rows, n)
            agg_exprs.append(fingerprint(n))
        aggregated = rows.groupBy(*word_columns(n), *map(named, id_cols)).agg(
            *agg_exprs
        )
        return self.with_labels(self._spelled(aggregated, n), fields)

    def word_uses(self, *fields: str, texts: bool = False) -> DataFrame:
        """Return unigram :meth:`totals`, with ``w1`` renamed to ``word``."""
        return self.totals(1, *fields, texts=texts).withColumnRenamed("w1", "word")

    def runs(self, levels: Sequence[int], *fields: str) -> DataFrame:
        """Return ``(n, *fields, uses)``: total n-gram occurrences per length and nonempty group."""
        groups = self._coded_counts(levels, *fields).groupBy("n", *map(named, fields))
        return groups.agg(F.sum("uses").alias("uses"))

    def fitting(self, pattern: Pattern) -> DataFrame:
        """Return ``(w1, ..., uses, texts)`` for the phrases that match a pattern."""
        phrases = self._fitting_counts(pattern).groupBy(*word_columns(len(pattern)))
        sums = phrases.agg(F.sum("uses").alias("uses"), count("*").alias("texts"))
        return self._spelled(sums, len(pattern))

    def uses_of(self, phrases: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Look up a materialized table of ``(n, w1, ...)`` phrases, encoded by ``word_key``.

        Returns its other columns with the ``key`` and ``uses`` of each text containing the phrase.
        Join the result to :meth:`documents` to keep only the records that pass the corpus filters.
        """
        join_keys = ["n", *word_columns(max(levels))]
        candidates = self._counts_for(phrases, levels)
        return lookup(candidates, phrases, join_keys, null_matches=True).drop(
            *join_keys
        )

    def fits_of(self, patterns: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Like :meth:`uses_of`, but treat null as a wildcard and return the matching words.

        Each count is looked up once per distinct wildcard mask, however many patterns share it.
        Patterns of up to six words have at most 126 such masks.
        """
        word_cols = word_columns(max(levels))
        masks_by_level = [[] for _ in word_cols]
        for n, *null_flags in (
            patterns.select("n", *map(isnull, word_cols)).distinct().collect()
        ):
            masks_by_level[n - 1].append(null_flags)
        mask = explode(
            collection_literal(masks_by_level, "array<array<array<boolean>>>")[
                col("n") - 1
            ]
        )
        masked_cols = {
            f"_{word_col}": when(~col("_open")[i], col(word_col))
            for i, word_col in enumerate(word_cols)
        }
        candidates = (
            self._counts_for(patterns, levels)
            .withColumn("_open", mask)
            .withColumns(masked_cols)
        )
        keyed_patterns = patterns.withColumnsRenamed(dict(zip(word_cols, masked_cols)))
        return lookup(
            candidates, keyed_patterns, ["n", *masked_cols], null_matches=True
        ).drop("_open", *masked_cols)

    def with_gram(self, rows: DataFrame, width: int) -> DataFrame:
        """Replace ``width`` word columns encoded by ``word_key`` with a ``gram`` text column."""
        return (
            self._spelled(rows, width)
            .withColumn("gram", gram(width))
            .drop(*word_columns(width))
        )

    @abstractmethod
    def hits(self, phrases: Sequence[Spellings], *fields: str) -> DataFrame:
        """Return ``documents(*fields)`` with ``hits``, an array of each phrase's count."""

    @abstractmethod
    def _fitting_counts(self, pattern: Pattern) -> DataFrame:
        """Return one encoded ``(w1, ..., uses)`` row per record and matching phrase."""

    @abstractmethod
    def _coded_counts(self, levels: Sequence[int], *fields: str) -> DataFrame:
        """Return the rows of :meth:`counts` with the words in their stored encoding."""

    def _gram_counts(self, levels: Sequence[int], *fields: str) -> DataFrame:
        counts = self.with_gram(self._coded_counts(levels, *fields), max(levels))
        return counts.select(*map(named, fields), "n", "gram", "uses")

    def _counts_for(self, phrases: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Return a superset of the encoded counts for ``phrases``, by ``key``."""
        return self._coded_counts(levels, self.key)

    def _coded_uses(self, n: int, *fields: str) -> DataFrame:
        """Like :meth:`_coded_counts`, but a record may have several rows for a phrase."""
        return self._coded_counts([n], *fields)

    def _spelled(self, rows: DataFrame, width: int) -> DataFrame:
        """Decode the word columns from their stored encoding to text."""
        return rows

    def _with_records(self, records: DataFrame) -> Self:
        return replace(self, records=records, stored_totals=None)

    def _is_list(self, field: str) -> bool:
        schema = self.records.schema
        return field in schema.names and isinstance(schema[field].dataType, ArrayType)

    def _is_multi_valued(self, field: str) -> bool:
        if field in self.records.columns:
            return self._is_list(field)
        if field not in self.links:
            raise ValueError(f"The corpus has no field {field!r}")
        return self.links[field].many or self._is_multi_valued(self.links[field].anchor)

    def _spread(
        self, rows: DataFrame, field: str, also_null: bool = False
    ) -> DataFrame:
        """Explode an array or scalar column into one row per distinct value."""
        values = array_compact(
            named(field) if self._is_list(field) else array(named(field))
        )
        values = array_append(values, None) if also_null else values
        return rows.withColumn(field, explode_outer(array_distinct(values)))

    def _attach(self, rows: DataFrame, field: str) -> DataFrame:
        """Add a field by recursively joining the lookup tables that link it to the records."""
        if field in rows.columns:
            return self._spread(rows, field) if self._is_list(field) else rows
        table, anchor, _ = self.links[field]
        values = table.select(named(anchor), named(field))
        return lookup(self._attach(rows, anchor), values, anchor, "left")

    def _pairs(self, field: str, also_null: bool = False) -> DataFrame:
        """Return the distinct ``(key, value)`` pairs of a linked, multi-valued field."""
        table, anchor, _ = self.links[field]
        pairs = table if anchor == self.key else self._attach(self.records, field)
        pairs = pairs.select(self.key, named(field))
        if also_null:
            pairs = pairs.unionByName(
                self.records.select(self.key), allowMissingColumns=True
            )
        return pairs.distinct()
