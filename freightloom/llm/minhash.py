"""Shingling and MinHash half-keys, which are paired to form LSH hash table keys.

Standard banding computes separate minhashes for each table. Tensoring computes two small sets of
half-keys and takes their Cartesian product, so m^2 tables need only 2m half-keys. Based on
Christiani, "Fast locality-sensitive hashing frameworks" (2019).
"""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from freightloom.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, run_starts
from freightloom.llm.words import (
    WHITE_SPACE,
    Words,
    build_normalization_table,
    iter_ngram_hashes,
)

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE, lower_case=True)


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
    """
    words = Words(texts, _NORMALIZATION_TABLE)
    hashes_by_length = dict(iter_ngram_hashes(words.hashes(), shingle_words))
    sets = []
    for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
        length = max(1, min(n_words, shingle_words))
        hashes = np.sort(
            hashes_by_length[length][start : start + n_words - length + 1].view(
                np.int64
            )
        )
        sets.append(hashes[run_starts(hashes)])
    return sets


def digest(shingles: np.ndarray) -> list[int]:
    """Return the 128-bit digest of a shingle set as two signed 64-bit integers."""
    return np.frombuffer(xxhash.xxh3_128_digest(shingles), "<i8").tolist()


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding with ``keys_per_side`` half-keys per side, each of ``hashes_per_key`` minhashes."""

    keys_per_side: int
    hashes_per_key: int = 4

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, hashes_per_key: int = 4
    ):
        """Choose the fewest half-keys that bound false negatives at ``similarity`` by ``miss_rate``."""
        mismatch_prob = max(1 - similarity**hashes_per_key, miss_rate / 2)
        return cls(
            math.ceil(math.log(miss_rate / 2) / math.log(mismatch_prob)), hashes_per_key
        )

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of half-keys per non-empty set. Left keys are even; right keys are odd."""
        n_keys = 2 * self.keys_per_side
        if not sets:
            return np.zeros((0, n_keys), np.int64)
        seeds = mix64(
            np.arange(1, n_keys * self.hashes_per_key + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        shingles = (mix64(np.concatenate(sets).view(np.uint64)) >> 32).astype(
            np.uint32
        ) | 1
        offsets = sizes_to_offsets([len(shingle_set) for shingle_set in sets])[:-1]
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.hashes_per_key, n_keys)
        keys = seeds[:n_keys, None]
        for multiplier_row in multipliers:
            minhashes = [
                np.minimum.reduceat(shingles * factor, offsets)
                for factor in multiplier_row
            ]
            keys = mix64(keys + np.array(minhashes))
        return (keys.view(np.int64).T << 1) | np.arange(n_keys) % 2
