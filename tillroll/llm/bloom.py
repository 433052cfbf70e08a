"""A blocked Bloom filter implemented with DataFrame operations.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007. A key sets one bit in each of
the eight words of a single 512-bit block. Each block is a row, so building takes one aggregation and probing one lookup.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``block_count`` blocks. Only blocks with at least one bit set are stored."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        row_count: int,
        bits_per_key: int = 16,
        max_bytes: int = 32 * 1024**2,
    ) -> "BlockedBloomFilter":
        """Build a filter sized for ``row_count`` keys. At 16 bits per key, the false positive rate is about 1 in 750.

        The filter is broadcast, so its size is capped at ``max_bytes``. Past that, more keys raise the false positive rate.
        """
        block_count = max(
            min(
                math.ceil(row_count * bits_per_key / 8 / _BLOCK_BYTES),
                max_bytes // _BLOCK_BYTES,
            ),
            1,
        )
        words = F.array(*(F.bit_or(mask) for mask in _bit_masks(key_col))).alias(
            "words"
        )
        return cls(
            df.groupBy(_block(key_col, block_count).alias("block")).agg(words),
            block_count,
        )

    def possible_hits(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives, without shuffling ``df``."""
        probes_df = df.select(F.col(key_col).alias("key"), F.struct("*").alias("row"))
        all_bits_set = reduce(
            and_,
            (
                F.col("words")[i].bitwiseAND(mask) != 0
                for i, mask in enumerate(_bit_masks("key"))
            ),
        )
        join_condition = (
            _block("key", self.block_count) == F.col("block")
        ) & all_bits_set
        return probes_df.join(
            F.broadcast(self.blocks), join_condition, "left_semi"
        ).select("row.*")


def _block(key_col: str, block_count: int) -> Column:
    return F.pmod(F.hash(key_col), F.lit(block_count))


def _bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask for each word, with the bit position taken from six bits of the key's hash."""
    positions = (
        F.shiftrightunsigned(F.xxhash64(key_col), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
