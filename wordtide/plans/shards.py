"""Write and retract the counts of an index. A *shard* is one n-gram level of one batch."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, element_at, input_file_name, lit, split

from wordtide.operators.clustering import in_word_order
from wordtide.plans.layout import (
    DOCUMENT_COPIES,
    PERIOD_TOTALS,
    POSITIONS,
    RETRACTED,
    SHARD_TOTALS,
    WORD_TOTALS,
    IndexSettings,
    counts_schema,
    counts_table,
    read_current,
)
from wordtide.runtime import run_in_parallel
from wordtide.sources.buckets import repartition_by_bucket
from wordtide.sources.store import PARQUET, Store


def write_shards(
    store: Store,
    counts: Mapping[int, DataFrame],
    file_format: str = PARQUET,
    ledgers: Mapping[str, DataFrame] | None = None,
    in_order: bool = False,
    positions: DataFrame | None = None,
    bucketed_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Append counts by n-gram level and any ``positions``, then their totals and any ``ledgers``.

    Parquet files are range-partitioned by first word, so a search reads few of them. The range key
    includes the document id to avoid skew from very frequent words. Set ``in_order`` if the counts
    are already partitioned and sorted this way. Unigram counts and positions are also copied into
    tables bucketed by document, so that each document's words are in a single file.
    ``bucketed_tables`` may supply the rows of those two tables, already bucketed.
    """

    def append_tables(tables: Mapping[str, DataFrame], table_format: str) -> None:
        if table_format == PARQUET and not in_order:
            sort_tasks = [partial(in_word_order, df) for df in tables.values()]
            tables = dict(zip(tables, run_in_parallel(store.spark, sort_tasks)))
        store.append(tables, table_format)

    def build_bucketed_copy(table: str, backfill: bool) -> DataFrame:
        if not backfill and table in (bucketed_tables or {}):
            return bucketed_tables[table]
        new_parts = slice(shard_offsets.get(table), None)
        df = (
            read_current(store, table)
            if backfill
            else store.read(table, parts=new_parts)
        )
        return repartition_by_bucket(df, "doc_id", df.count())

    write_tasks = [
        partial(
            append_tables,
            {counts_table(n): df for n, df in counts.items()},
            file_format,
        )
    ]
    if positions is not None:
        write_tasks.append(partial(append_tables, {POSITIONS: positions}, PARQUET))
    shard_offsets = get_shard_counts(store)
    with store.transaction():
        run_in_parallel(store.spark, write_tasks)
        derived_tables = {SHARD_TOTALS: compute_shard_totals(store, shard_offsets)}
        for table, copy_table in DOCUMENT_COPIES.items():
            if len(store.paths(table)) > shard_offsets.get(table, 0):
                derived_tables[copy_table] = build_bucketed_copy(
                    table, bool(shard_offsets.get(table)) and not store.has(copy_table)
                )
        store.append(
            {**derived_tables, **(ledgers or {})}, dealt=DOCUMENT_COPIES.values()
        )


def get_shard_counts(store: Store) -> dict[str, int]:
    """Return the number of shards in each count table, the positions table and the bucketed copies."""
    tables = [*map(counts_table, IndexSettings.of(store).levels), POSITIONS]
    return {
        table: len(store.paths(table)) for table in (*tables, *DOCUMENT_COPIES.values())
    }


def read_shards_since(
    store: Store, shard_offsets: Mapping[str, int]
) -> dict[int, DataFrame]:
    """Read the shards written after a :func:`get_shard_counts` snapshot, keyed by n-gram level."""
    tables = {n: counts_table(n) for n in IndexSettings.of(store).levels}
    return {
        n: store.read(
            table, counts_schema(n), parts=slice(shard_offsets.get(table), None)
        )
        for n, table in tables.items()
    }


def compute_shard_totals(
    store: Store, shard_offsets: Mapping[str, int] | None = None
) -> DataFrame:
    """Compute ``(batch_id, n, ngram_rows, uses)`` from shard files, using folder names as batch ids."""
    shard_offsets = shard_offsets or {}

    def compute_file_totals(n: int, df: DataFrame) -> DataFrame:
        folders = store.paths(counts_table(n))[shard_offsets.get(counts_table(n)) :]
        agg_exprs = count("*").alias("ngram_rows"), F.sum("uses").alias("uses")
        # Grouping by file hashes a long path for every row, so skip it when there is only one shard.
        if len(folders) == 1:
            totals_df = df.agg(lit(f"{folders[0]}/").alias("file"), *agg_exprs).where(
                "ngram_rows > 0"
            )
        else:
            totals_df = (
                df.withColumn("file", input_file_name()).groupBy("file").agg(*agg_exprs)
            )
        return totals_df.withColumn("n", lit(n))

    file_totals_df = reduce(
        DataFrame.union,
        starmap(compute_file_totals, read_shards_since(store, shard_offsets).items()),
    )
    by_shard = file_totals_df.groupBy(
        element_at(split("file", "/"), -2).alias("batch_id"), "n"
    )
    return by_shard.agg(*(F.sum(name).alias(name) for name in ("ngram_rows", "uses")))


def retract_counts(store: Store, documents: DataFrame) -> None:
    """Soft-delete all existing counts for the given ``doc_id`` values without rewriting any shard."""
    retractions = store.get(RETRACTED, [])
    with store.transaction():
        store.append(
            {
                RETRACTED: documents.select(
                    "doc_id", lit(len(retractions)).alias("number")
                )
            }
        )
        store.set(RETRACTED, [*retractions, get_shard_counts(store)])


def reset_sharded_tables(store: Store, *tables: str) -> None:
    """Reset the given sharded tables, so that earlier retractions do not apply to their new rows."""
    retractions = [
        {
            table: num_shards
            for table, num_shards in shard_counts.items()
            if table not in tables
        }
        for shard_counts in store.get(RETRACTED, [])
    ]
    with store.transaction():
        store.forget(*tables)
        store.set(RETRACTED, retractions)


def reset_count_tables(store: Store) -> None:
    """Reset the count tables, along with their positions, bucketed copies, totals and retractions."""
    with store.transaction():
        store.forget(
            SHARD_TOTALS,
            RETRACTED,
            WORD_TOTALS,
            PERIOD_TOTALS,
            *get_shard_counts(store),
        )
        store.set(RETRACTED, [])
