"""Bloom filtering to isolate the few rows a join or window needs, so the rest avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from freightloom.functions.columns import named

# The filter has at most 2 ** WORD_BITS 64-bit words. Each key sets four bits in a single word.
WORD_BITS = 20
_NUM_HASHES = 4


class BloomFilter:
    """A Bloom filter over key columns, stored as a broadcast table of bounded size.

    It matches every row whose key was added, including null keys, plus a few false positives. With
    many millions of keys the false positive rate grows, which affects runtime but not correctness.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]):
        self.keys = keys
        self.words = hashes.groupBy(*named(_word=_word("hash"))).agg(
            *named(_bits=f"bit_or({_bit_mask('hash')})")
        )

    @classmethod
    def of_keys(cls, table: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from all keys in ``table``."""
        return cls(table.select(*named(hash=_hash(keys))), keys)

    @classmethod
    def of_repeats(cls, table: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in ``table``."""
        return cls(
            table.groupBy(*named(hash=_hash(keys))).count().filter("count > 1"), keys
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches.

        Each result scans the input. Key types must match those used to build the filter.
        """
        hashed = df.select("*", *named(_sifted=_hash(self.keys)))
        probed = hashed.join(
            broadcast(self.words), expr(f"_word = {_word('_sifted')}"), "left"
        )
        might_match = expr(f"({_bit_mask('_sifted')} & ~coalesce(_bits, 0)) = 0")
        matched, unmatched = (
            probed.filter(condition).select(df.columns)
            for condition in (might_match, ~might_match)
        )
        return matched, unmatched


def _hash(keys: Sequence[str]) -> str:
    return f"shiftrightunsigned(xxhash64({', '.join(keys)}), {64 - WORD_BITS - 6 * _NUM_HASHES})"


def _word(key_hash: str) -> str:
    return f"shiftright({key_hash}, {6 * _NUM_HASHES})"


def _bit_mask(key_hash: str) -> str:
    positions = (
        f"int(shiftright({key_hash}, {6 * probe}) & 63)" for probe in range(_NUM_HASHES)
    )
    return (
        "(" + " | ".join(f"shiftleft(1L, {position})" for position in positions) + ")"
    )
