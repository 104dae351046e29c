"""Shuffle large numbers of narrow rows as compressed Arrow blocks.

A count row holds only a few small integers. Shuffled individually, it takes several times the size
of its data, and as much again when a sort spills to disk. Instead, each task emits one
``(part, block)`` row for all the rows of a batch that belong to the same partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wordtide.operators.lookup import fits_broadcast
from wordtide.runtime import register_pickle_by_value
from wordtide.sources.buckets import get_num_buckets

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "part int, block binary"
ROWS_PER_OUTPUT_BATCH = 65_536

_ROWS_DEALT_AT_ONCE = 1_000_000
_MIN_ROWS_PER_PARTITION = 1_000
_JOINED_ROWS_PER_PART = 8_000_000
_RECORDS_PER_PARTITION = 250_000
_PARTITIONS_PER_TASK = 8


def choose_partition_count(rows: DataFrame, size: int, max_partition_rows: int) -> int:
    """Choose a partition count for ``size`` rows that caps partition size and fills the cluster."""
    parallelism = min(
        get_num_buckets(rows.sparkSession), size // _MIN_ROWS_PER_PARTITION
    )
    return max(parallelism, size // max_partition_rows + 1)


def join_records(counts: DataFrame, records: DataFrame) -> DataFrame:
    """Join stored counts to a stored table that has at most one row per ``doc_id``.

    ``records`` is broadcast if it is small enough. Otherwise both sides are partitioned by
    ``doc_id``, and each task holds its records in memory while streaming its counts, so that Spark
    sorts only blocks.
    """
    joined = counts.join(broadcast(records), "doc_id")
    if fits_broadcast(records):
        return joined
    records = records.dropna(subset="doc_id")
    [(row_count, distinct_count)] = records.agg(
        count("*"), count_distinct("doc_id")
    ).collect()
    if distinct_count < row_count:
        return counts.join(records, "doc_id")
    num_partitions = (
        choose_partition_count(counts, counts.count(), _JOINED_ROWS_PER_PART)
        + row_count // _RECORDS_PER_PARTITION
    )

    def to_tagged_blocks(rows: DataFrame, is_count: bool) -> DataFrame:
        return partition_by_document(rows, num_partitions).withColumn(
            "is_count", lit(is_count)
        )

    unioned = to_tagged_blocks(records, False).union(to_tagged_blocks(counts, True))
    records_first = unioned.repartitionById(
        num_partitions, "part"
    ).sortWithinPartitions("is_count")
    schema = joined.schema.toNullable()
    return records_first.mapInArrow(
        partial(_join_partition, to_arrow_schema(schema)), schema
    )


def partition_by_document(rows: DataFrame, parts: int) -> DataFrame:
    """Hash-partition rows by ``doc_id`` and pack them into ``BLOCK_SCHEMA`` blocks."""
    with_partition_id = rows.select(
        pmod(xxhash64(col("doc_id").cast("long")), lit(parts)), "*"
    )
    return with_partition_id.mapInArrow(_partition_by_first_column, BLOCK_SCHEMA)


def assign_partitions_to_tasks(dealt: DataFrame, parts: int) -> DataFrame:
    """Assign each task a contiguous range of ``BLOCK_SCHEMA`` partitions.

    Partitions are sized to fit in memory, which makes them too small to justify one task each in
    every later pass. Read the result with :func:`iter_partition_tables`.
    """
    parallelism = get_num_buckets(dealt.sparkSession)
    num_tasks = min(
        parts, parallelism * ceil(parts / (parallelism * _PARTITIONS_PER_TASK))
    )
    task_id = (col("part").cast("long") * num_tasks / parts).cast("int")
    return dealt.repartitionById(num_tasks, task_id).sortWithinPartitions("part")


def argsort_with_ties(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort by integer keys and a mask of sorted rows that tie with the previous.

    The keys and the row index are bit-packed into one integer, because NumPy's sort is about ten
    times as fast as its argsort. Keys too wide to pack are sorted one at a time, last key first.
    """
    if not (num_rows := len(keys[0])):
        return np.empty(0, np.int64), np.empty(0, bool)
    key_mins = [int(key.min()) for key in keys]
    index_bits = num_rows.bit_length()
    bit_widths = [
        (int(key.max()) - key_min).bit_length() for key, key_min in zip(keys, key_mins)
    ]
    if sum(bit_widths) + index_bits < 64:
        packed = np.zeros(num_rows, np.int64)
        for key, key_min, bit_width in [
            *zip(keys, key_mins, bit_widths),
            (np.arange(num_rows), 0, index_bits),
        ]:
            packed <<= bit_width
            packed += key
            packed -= key_min
        packed.sort()
        order = packed & (2**index_bits - 1)
        packed >>= index_bits
        return order, np.append(False, packed[1:] == packed[:-1])
    if len(keys) == 1:
        order = np.argsort(keys[0], kind="stable")
    else:
        order, _ = argsort_with_ties(*keys[1:])
        order = order[argsort_with_ties(keys[0][order])[0]]
    ties = [
        sorted_key[1:] == sorted_key[:-1] for sorted_key in (key[order] for key in keys)
    ]
    return order, np.append(False, np.logical_and.reduce(ties))


def pack(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = {"compression": "zstd", "use_threads": False}
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpack(block: pa.BinaryScalar, columns: int | None = None) -> pa.Table:
    """Deserialize a block into a table, optionally reading only the first ``columns`` columns."""
    options = pa.ipc.IpcReadOptions(
        use_threads=False, included_fields=list(range(columns or 0))
    )
    return pa.ipc.open_stream(block.as_buffer(), options=options).read_all()


def downcast_integers(rows: pa.Table) -> pa.Table:
    """Downcast each int64 column to int32 if its values fit."""

    def downcast(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if column.type != pa.int64():
            return column
        bounds = pc.min_max(column).as_py().values()
        return (
            column.cast("int32")
            if all(abs(bound or 0) < 2**31 for bound in bounds)
            else column
        )

    return pa.table(list(map(downcast, rows.columns)), rows.column_names)


def pack_partitions(rows: pa.Table, parts: np.ndarray) -> pa.RecordBatch:
    """Pack the rows of each partition into a single ``BLOCK_SCHEMA`` row."""
    order = np.argsort(
        parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable"
    )
    return pack_partitions_at_offsets(rows.take(order), np.cumsum(np.bincount(parts)))


def pack_partitions_at_offsets(
    rows: pa.Table, offsets: Sequence[int]
) -> pa.RecordBatch:
    """Like :func:`pack_partitions`, for presorted rows. Each offset starts the next partition."""
    boundaries = [0, *offsets, len(rows)]
    partition_ids = np.flatnonzero(np.diff(boundaries))
    blocks = [pack(rows[boundaries[i] : boundaries[i + 1]]) for i in partition_ids]
    arrays = [pa.array(partition_ids, pa.int32()), pa.array(blocks, pa.binary())]
    return pa.record_batch(arrays, ["part", "block"])


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.BinaryScalar]:
    return (block for batch in batches for block in batch["block"])


def unpack_blocks(blocks: Iterable[pa.BinaryScalar]) -> pa.Table | None:
    """Deserialize blocks into a single table, or return None if there are no blocks."""
    tables = [unpack(block) for block in blocks]
    if not tables:
        return None
    return pa.concat_tables(tables, promote_options="permissive").combine_chunks()


def iter_partition_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Lazily unpack one table per partition assigned by :func:`assign_partitions_to_tasks`."""
    keyed_blocks = (
        pair
        for batch in batches
        for pair in zip(batch["part"].to_pylist(), batch["block"])
    )
    for _, group in groupby(keyed_blocks, lambda pair: pair[0]):
        yield unpack_blocks(block for _, block in group)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch | pa.Table],
) -> Iterator[pa.Table]:
    """Coalesce batches so that the blocks sliced from them are large enough to compress well."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(
            batch if isinstance(batch, pa.Table) else pa.Table.from_batches([batch])
        )
        num_rows += len(batch)
        if num_rows >= _ROWS_DEALT_AT_ONCE:
            yield downcast_integers(
                pa.concat_tables(buffer, promote_options="permissive")
            )
            buffer, num_rows = [], 0
    if num_rows:
        yield downcast_integers(pa.concat_tables(buffer, promote_options="permissive"))


def _partition_by_first_column(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        yield pack_partitions(table.remove_column(0), table[0].to_numpy())


def _join_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tagged_blocks = (
        pair
        for batch in batches
        for pair in zip(batch["is_count"].to_pylist(), batch["block"])
    )
    records = None
    for is_count, group in groupby(tagged_blocks, lambda pair: pair[0]):
        blocks = (block for _, block in group)
        if not is_count:
            records = unpack_blocks(blocks).sort_by("doc_id")
        elif records:
            for counts in coalesce_batches(map(unpack, blocks)):
                # Sort by doc_id so that a document's repeated field values compress well on disk.
                for batch in counts.sort_by("doc_id").to_batches(ROWS_PER_OUTPUT_BATCH):
                    joined = _join_on_doc_id(batch, records).select(schema.names)
                    yield from joined.cast(schema).to_batches()


def _join_on_doc_id(counts: pa.RecordBatch, records: pa.Table) -> pa.Table:
    record_doc_ids = records["doc_id"].to_numpy()
    count_doc_ids = counts["doc_id"]
    indices = np.searchsorted(
        record_doc_ids, count_doc_ids.fill_null(0).to_numpy()
    ).clip(max=len(record_doc_ids) - 1)
    fields = records.drop_columns("doc_id").take(indices)
    joined = pa.table(
        counts.columns + fields.columns, counts.column_names + fields.column_names
    )
    return joined.filter(pc.equal(count_doc_ids, record_doc_ids[indices]))
