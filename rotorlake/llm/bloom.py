"""A blocked Bloom filter stored as a DataFrame (Putze, Sanders and Singler, 2007).

Each key hashes to one block of eight 64-bit words and sets one bit in each word. Building the
filter takes a single aggregation, and each probe looks up a single row.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.llm.storage import store

# Caps the broadcast filter at 64 MiB. Additional keys only raise the false positive rate.
MOST_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"word_{number}" for number in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def _block_index(key: Column | str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), n_blocks)


def _bit_mask(key: Column | str, word_col: str) -> Column:
    position = F.shiftrightunsigned(
        F.xxhash64(F.lit(1), key), 6 * _WORD_COLUMNS.index(word_col)
    )
    one = F.lit(1).cast("bigint")
    return F.call_function("shiftleft", one, position.bitwiseAND(63).cast("int"))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `n_blocks` blocks. `blocks` stores only those with bits set."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: Column | str, bits_per_key: int = 16) -> Self:
        """Build a filter on `key`. At 16 bits per key, the false positive rate is about 0.1%."""
        n_blocks = min(df.count() * bits_per_key // _BLOCK_BITS + 1, MOST_BLOCKS)
        words = [F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS]
        return cls(
            store(df.groupBy(_block_index(key, n_blocks).alias("block")).agg(*words)),
            n_blocks,
        )

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches without a shuffle.

        `key` must have the same data type as the key used to build the filter.
        """
        blocks = F.broadcast(self.blocks)
        conditions = [
            blocks[word].bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORD_COLUMNS
        ]
        conditions.append(blocks["block"] == _block_index(key, self.n_blocks))
        return df.join(blocks, conditions, "left_semi"), df.join(
            blocks, conditions, "left_anti"
        )
