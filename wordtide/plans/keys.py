"""Look up, upsert and delete rows by key. Cost scales with the number of keys, not index size."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, expr, isnull, pmod, shiftright

from wordtide.functions.expressions import MAX_PUSHDOWN_IDS, isin_bulk
from wordtide.operators.lookup import fits_broadcast
from wordtide.plans.layout import (
    POSITIONS,
    SCHEMAS,
    resolve_document_table,
    counts_table,
    read_without_retracted,
)
from wordtide.runtime import run_in_parallel, materialize
from wordtide.sources.buckets import get_num_buckets
from wordtide.sources.store import FILE_COLUMN, PARQUET, Store
from wordtide.tables import get_bucket_key

# A table is fully rewritten if readers would otherwise have to skip more replaced files than this.
MAX_REPLACED_FILES = 1000


class LookupKeys:
    """The non-null keys of a stored or materialized batch, sized once and reused across lookups.

    If there are no more keys than buckets, they are pushed down as a filter for bucket pruning.
    Larger key sets are broadcast if they fit, and otherwise shuffled to match the table's buckets.
    All three strategies return the same rows, and none shuffles a bucketed table.

    The join key is the table's bucket key, or ``doc_id`` if it has none; ``columns`` must include
    it. ``broadcast=False`` disables broadcasting, for keys that should stay off the driver.
    """

    def __init__(
        self, store: Store, batch: DataFrame, *columns: str, broadcast: bool = True
    ):
        self._store = store
        self._keys = batch.select(*columns)
        limit = min(get_num_buckets(store.spark), MAX_PUSHDOWN_IDS)
        first_rows = self._keys.take(limit + 1)
        self._few = first_rows if len(first_rows) <= limit else None
        self._may_broadcast = broadcast and self._few is None
        self._broadcast = self._may_broadcast and fits_broadcast(self._keys)

    def rows_in(
        self, table: str, parts: slice = slice(None), with_file: bool = False
    ) -> DataFrame:
        """Return the rows of ``table`` that match these keys. See ``Store.read`` for arguments."""
        read = partial(
            self._store.read, by_key=not self._broadcast, with_file=with_file
        )
        return self._matching(table, read(table, SCHEMAS.get(table), parts), True)

    def word_counts(self) -> DataFrame:
        """Read the current ``(doc_id, w1, uses)`` for these documents from the by-document copy."""
        table = resolve_document_table(self._store, counts_table(1))
        if self._bitmaps is None:
            return self._current_rows_in(table)
        doc_id = col("doc_id")
        is_bit_set = bit_get("bits", pmod(doc_id, 64).cast("int")) == 1
        join_condition = (shiftright(doc_id, 6) == col("stretch")) & is_bit_set

        def read_counts(parts: slice) -> DataFrame:
            counts = self._store.read(table, SCHEMAS.get(table), parts)
            return counts.join(F.broadcast(self._bitmaps), join_condition, "left_semi")

        return read_without_retracted(self._store, {table: read_counts})[table]

    def postings(self) -> DataFrame:
        """Read the current ``(doc_id, w1, gaps)`` for these documents from the by-document copy."""
        return self._current_rows_in(resolve_document_table(self._store, POSITIONS))

    def remove_from(self, *tables: str) -> None:
        """Delete the rows matching these keys from each table, skipping tables that don't exist."""
        self.replace_in(dict.fromkeys(filter(self._store.has, tables)))

    def replace_in(self, tables: Mapping[str, DataFrame | None]) -> None:
        """Replace the rows matching these keys with new rows, rewriting only the affected files."""
        with self._store.transaction():
            rewrites = (partial(self._rewrite, *entry) for entry in tables.items())
            run_in_parallel(self._store.spark, rewrites)

    @cached_property
    def _bitmaps(self) -> DataFrame | None:
        """The keys as one bitmap (``bits``) per block of 64 document ids (``stretch``), or None.

        Used only when the keys are too large to broadcast but the bitmaps fit. Each document has
        many count rows, so a bucketed join would sort far more data than the keys themselves.
        """
        if self._broadcast or not self._may_broadcast:
            return None
        ids = self._keys.select("doc_id").dropna()
        bits = expr("bit_or(shiftleft(1L, int(pmod(doc_id, 64)))) AS bits")
        bitmaps = materialize(
            ids.groupBy(shiftright("doc_id", 6).alias("stretch")).agg(bits)
        )
        return bitmaps if fits_broadcast(bitmaps) else None

    def _current_rows_in(self, table: str) -> DataFrame:
        return read_without_retracted(
            self._store, {table: partial(self.rows_in, table)}
        )[table]

    def _rewrite(self, table: str, new_rows: DataFrame | None) -> None:
        def apply_changes(rows: DataFrame) -> DataFrame:
            unmatched = self._matching(table, rows, False).to(rows.schema)
            return (
                unmatched
                if new_rows is None
                else unmatched.union(new_rows.to(rows.schema))
            )

        store, files = self._store, self._files_in(table)
        if files is None:
            store.replace({table: apply_changes(store.read(table))})
        elif files or new_rows is not None:
            file_rows = (
                store.read(table, with_file=True)
                .where(isin_bulk(FILE_COLUMN, files))
                .drop(FILE_COLUMN)
            )
            store.replace_files(table, files, apply_changes(file_rows))

    def _files_in(self, table: str) -> list[str] | None:
        """Return the files containing these keys, or None if the table needs a full rewrite."""
        if self._store.paths(table) != self._store.paths(table, PARQUET):
            return None
        max_files = MAX_REPLACED_FILES - len(self._store.replaced_files(table))
        files = (
            self.rows_in(table, with_file=True)
            .select(FILE_COLUMN)
            .distinct()
            .take(max_files + 1)
        )
        return [name for (name,) in files] if len(files) <= max_files else None

    def _matching(self, table: str, rows: DataFrame, keep_matches: bool) -> DataFrame:
        key = get_bucket_key(table, rows.columns) or "doc_id"
        if self._few is not None:
            is_match = isin_bulk(key, sorted({row[key] for row in self._few} - {None}))
            return rows.where(is_match if keep_matches else ~is_match | isnull(key))
        keys = self._keys.select(key)
        keys = F.broadcast(keys) if self._broadcast else keys.distinct()
        return rows.join(keys, key, "left_semi" if keep_matches else "left_anti")
