"""Skew-aware joins from a large table, such as tokens, to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wordtide.fields import named
from wordtide.functions.expressions import total
from wordtide.runtime import materialize

BROADCAST_SETTING = "spark.wordtide.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# In a salted join, no key sends more than about 1 / KEY_SLICES of all rows to a single task.
KEY_SLICES = 10_000

_ROW_OVERHEAD_BYTES = 32
_CELL_BYTES = 8
_COLLECTION_TYPES = (ArrayType, MapType)


def fits_broadcast(table: DataFrame) -> bool:
    """Check the estimated size against ``spark.wordtide.maxBroadcastBytes``, in one table scan."""
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        map(_estimate_cell_bytes, table.schema), lit(_ROW_OVERHEAD_BYTES).cast("long")
    )
    [(table_bytes,)] = table.agg(total(row_bytes)).collect()
    return table_bytes <= max_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits, to avoid a shuffle. For joins without key skew."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_matches: bool = False,
    small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, using a broadcast join if it fits and a salted join otherwise.

    Args:
        rows: The large side. It may be arbitrarily skewed and have any column names.
        table: The lookup table. It is read twice, so it should be stored or materialized.
        on: Join keys, which must have the same names on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_matches: Whether to compare keys with null-safe equality.
        small: The precomputed result of :func:`fits_broadcast`, if available.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    temp_prefix = _unused_column_prefix([*rows.columns, *table.columns])
    salt_column = f"{temp_prefix}salt"
    if fits_broadcast(table) if small is None else small:
        table = broadcast(table)
    else:
        rows, table = _salt_hot_keys(rows, table, join_keys, salt_column)
        join_keys.append(salt_column)
    key_aliases = {key: f"{temp_prefix}key{i}" for i, key in enumerate(join_keys)}
    conditions = [
        named(key).eqNullSafe(col(alias)) if null_matches else named(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        salt_column, *key_aliases.values()
    )


def _unused_column_prefix(column_names: Sequence[str]) -> str:
    """Return a prefix of underscores that none of the column names starts with."""
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in column_names))


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its row count, and replicate its lookup rows per salt.

    Fewer than ``KEY_SLICES`` keys can be hot, so their hashes are safe to broadcast. The salt is a
    deterministic hash of the row's content, so a retried task sends it to the same partition.
    """
    # Don't cast string keys: they must keep their collation so that equal keys get equal hashes.
    string_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    }
    key_hash = xxhash64(
        *[
            named(k) if k in string_columns else named(k).cast("string")
            for k in join_keys
        ]
    )
    key_counts = materialize(
        rows.groupBy(key_hash.alias("_hash")).agg(count("*").alias("_rows"))
    )
    proportional_salts = ceil(
        col("_rows") / key_counts.agg(F.sum("_rows")).scalar() * KEY_SLICES
    )
    hot_keys = key_counts.select(
        "_hash", least(proportional_salts, "_rows").alias("_salts")
    ).where(col("_salts") > 1)
    hash_column = f"{salt_column}_hash"
    num_salts_column = f"{salt_column}_spread"
    hot_keys = broadcast(materialize(hot_keys.toDF(hash_column, num_salts_column)))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == col(hash_column), "left")
        return joined.withColumn(salt_column, salt).drop(hash_column, num_salts_column)

    num_salts = coalesce(num_salts_column, lit(1))
    hashable_columns = [
        named(field.name) for field in rows.schema if _is_cheap_to_hash(field.dataType)
    ]
    return (
        add_salt(rows, pmod(xxhash64(*hashable_columns), num_salts)),
        add_salt(table, explode(sequence(lit(0), num_salts - 1))),
    )


def _is_cheap_to_hash(data_type: DataType) -> bool:
    """Check that a type has no arrays, maps or variants, which are slow or impossible to hash."""
    if isinstance(data_type, StructType):
        return all(_is_cheap_to_hash(field.dataType) for field in data_type)
    return not isinstance(data_type, (*_COLLECTION_TYPES, VariantType))


def _estimate_cell_bytes(cell: StructField) -> Column:
    value = named(cell.name)
    if isinstance(cell.dataType, (*_COLLECTION_TYPES, StructType)):
        value = to_json(value)
    elif not isinstance(cell.dataType, (StringType, BinaryType)):
        return lit(_CELL_BYTES)
    return coalesce(octet_length(value), lit(0)) + _CELL_BYTES
