"""Streaming digests of id lists that may be too large to fit in a single task's memory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, shiftright, sort_array

_BLOCK_BITS = 16
_BATCH_ROWS = 4096


def digest_ids(
    df: DataFrame, key: str, id_column: str, result_column: str
) -> DataFrame:
    """Compute the SHA-256 of each binary ``key``'s non-null ids, ascending and comma-separated.

    Ids are sorted and concatenated in blocks of at most 65,536, which are processed in parallel.
    Partial SHA-256 digests cannot be merged, so each key's blocks then stream through one hasher.
    """
    block_id = shiftright(id_column, _BLOCK_BITS).alias("block")
    ids_csv = array_join(sort_array(collect_list(id_column)).cast("array<string>"), ",")
    blocks_df = (
        df.dropna(subset=id_column).groupBy(key, block_id).agg(ids_csv.alias("listed"))
    )
    sorted_df = blocks_df.repartition(key).sortWithinPartitions(key, "block")
    encoded_df = sorted_df.select(key, col("listed").cast("binary"))
    return encoded_df.mapInArrow(_hash_blocks, "key binary, digest string").toDF(
        key, result_column
    )


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(blocks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = sha256(next(blocks)[1])
        for _, ids_csv in blocks:
            hasher.update(b"," + ids_csv)
        return hasher.hexdigest()

    pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
    rows = (
        {"key": key, "digest": compute_digest(group)}
        for key, group in groupby(pairs, itemgetter(0))
    )
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows)
