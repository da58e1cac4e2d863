"""A blocked Bloom filter, built as a small table by aggregation and applied by a broadcast join.

All bits for a key are in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-
Efficient Bloom Filters", 2007), so a membership test is one lookup in the scan's generated code.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Each row stores a block's words, its index and a few headers.
_BLOCK_BYTES = 8 * (_BLOCK_WORDS + 5)
# The false positive rate is about 0.4% at the maximum bits per key and 40% at the minimum.
_MOST_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 2
_MAX_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter parameters: `n_blocks` rows of words, with `n_probes` bits set per key."""

    n_blocks: int
    n_probes: int

    @classmethod
    def sized(cls, n_keys: int, max_bytes: int) -> Self | None:
        """Size a filter for `n_keys` within `max_bytes`; return None if too small to be useful."""
        n_blocks = min(
            n_keys * _MOST_BITS_PER_KEY // _BLOCK_BITS + 1, max_bytes // _BLOCK_BYTES
        )
        bits_per_key = n_blocks * _BLOCK_BITS / max(n_keys, 1)
        if bits_per_key < _FEWEST_BITS_PER_KEY:
            return None
        return cls(n_blocks, min(round(bits_per_key / 2), _MAX_PROBES))

    def likely_among(
        self, df: DataFrame, key_hash: Column, hashes: DataFrame
    ) -> DataFrame:
        """Keep rows whose `key_hash` is in the single-column `hashes`, plus any false positives."""
        words_sql = (
            f"transform(sequence(0L, {_BLOCK_WORDS - 1}), at -> zeroifnull(_set[at]))"
        )
        blocks = (
            self._placed(hashes.toDF("_hash"))
            .groupBy("_block", "_word")
            .agg(F.expr("bit_or(_mask) as _bits"))
            .groupBy("_block")
            .agg(F.expr("map_from_entries(collect_list(struct(_word, _bits))) as _set"))
            .selectExpr("_block", f"{words_sql} as _words")
        )
        return (
            self._placed(df.withColumn("_hash", key_hash))
            .join(F.broadcast(blocks), "_block")
            .filter("_words[_word] & _mask = _mask")
            .drop("_block", "_hash", "_again", "_word", "_mask", "_words")
        )

    def _placed(self, hashed: DataFrame) -> DataFrame:
        bits = (
            f"shiftleft(1L, int(_again >> {6 * probe} & 63))"
            for probe in range(self.n_probes)
        )
        return hashed.selectExpr("*", "xxhash64(_hash) as _again").selectExpr(
            "*",
            f"pmod(_hash, {self.n_blocks * _BLOCK_WORDS}) div {_BLOCK_WORDS} as _block",
            f"int(pmod(_hash, {_BLOCK_WORDS})) as _word",
            f"{' | '.join(bits)} as _mask",
        )
