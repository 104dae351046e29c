"""Prune rare n-grams before the shuffle: an n-gram is never more frequent than its sub-n-grams."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from wordtide.operators.ngrams import word_columns
from wordtide.runtime import materialize

# Cap the number of 64-bit blocks so the filter can always be broadcast. The false positive rate is
# about 0.5% for up to 16 million frequent n-grams, and about 50% at 120 million.
MAX_BLOCKS = 1 << 22

_PHRASES_PER_BLOCK = 4
_BITS_PER_PHRASE = 4


def fingerprint(n: int, offset: int = 0) -> Column:
    """Hash ``n`` consecutive word columns, skipping the first ``offset``."""
    return xxhash64(*word_columns(offset + n)[offset:]).alias("fingerprint")


@dataclass(frozen=True, eq=False)
class NgramBloomFilter:
    """A blocked Bloom filter of the frequent n-grams of length ``n``.

    A longer n-gram passes if its prefix is in the filter. With ``both_ends``, its suffix must be
    too. The filter is only an optimization: false positives are possible, and a newly created
    filter passes everything.
    """

    both_ends: bool = True
    blocks: DataFrame | None = None
    size: int = 1
    n: int = 0

    def refined(self, frequent_df: DataFrame, n: int) -> NgramBloomFilter:
        """Build a filter from the ``fingerprint`` column of longer n-grams, reading it twice."""
        num_blocks = min(MAX_BLOCKS, frequent_df.count() // _PHRASES_PER_BLOCK + 1)
        hash_col = col("fingerprint")
        blocks = frequent_df.groupBy(_block(hash_col, num_blocks).alias("_block"))
        blocks = materialize(blocks.agg(bit_or(_bits(hash_col)).alias("_bits")))
        return replace(self, blocks=broadcast(blocks), size=num_blocks, n=n)

    def sift(self, ngrams_df: DataFrame, n: int) -> DataFrame:
        """Drop the rows whose n-gram (``w1`` to ``wn``) does not pass the filter."""
        if self.blocks is None:
            return ngrams_df
        might_contain = self._holds(col("_hashed"), col("_block"), col("_bits"))
        for offset in (0, n - self.n) if self.both_ends else (0,):
            hashed_df = ngrams_df.withColumn("_hashed", fingerprint(self.n, offset))
            ngrams_df = hashed_df.join(self.blocks, might_contain, "left_semi")
        return ngrams_df.drop("_hashed")

    def split(self, rows: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose hash may be in the filter and those whose hash is not."""
        might_contain = self._holds(
            hash_col, self.blocks["_block"], self.blocks["_bits"]
        )
        return tuple(
            rows.join(self.blocks, might_contain, how)
            for how in ("left_semi", "left_anti")
        )

    def _holds(self, hash_col: Column, block: Column, bits: Column) -> Column:
        return (_block(hash_col, self.size) == block) & (
            _bits(hash_col).bitwiseOR(bits) == bits
        )


def _block(hash_col: Column, size: int) -> Column:
    return shiftrightunsigned(hash_col, 6 * _BITS_PER_PHRASE) % size


def _bits(hash_col: Column) -> Column:
    positions = (
        shiftright(hash_col, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_PHRASE)
    )
    one = lit(1).cast("long")
    masks = (call_function("shiftleft", one, pos.cast("int")) for pos in positions)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
