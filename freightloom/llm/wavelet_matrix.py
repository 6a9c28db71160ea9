"""Store an integer sequence as bit planes that support access, rank and select without decoding.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Queries are vectorized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from freightloom.llm.arrays import sizes_to_offsets

# The rank index stores one cumulative popcount per block of this many bits.
_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class BitPlane:
    """A packed bit vector, LSB first, padded to a block boundary with at least one zero bit."""

    def __init__(self, packed: bytes, size: int):
        self.packed = packed
        self.size = size
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, len(_WORD_STARTS))

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        padded_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(padded_bytes, b"\0"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        byte_values = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(byte_values, count=self.size, bitorder="little").view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS.take(bit_offsets[:, None] - _WORD_STARTS, mode="clip")
        ones_in_block = np.bitwise_count(self._blocks[blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[blocks] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        ones = self._ones_before[:-1]
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def follow(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit to the next plane, where zeros are ordered first."""
        return bit * self.zeros + self.rank(bit, positions)


class WaveletMatrix:
    """One plane per value bit, MSB first, each stably partitioned by the previous plane's bits."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self.size = planes[0].size

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Decode the whole sequence, which is much faster than accessing every position."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, lower_bits = plane.unpacked(), values
            values = np.empty_like(lower_bits)
            values[np.flatnonzero(~bits)] = lower_bits[: plane.zeros]
            values[np.flatnonzero(bits)] = lower_bits[plane.zeros :] | (1 << shift)
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            values = values << 1 | bits
            positions = plane.follow(bits, positions)
        return values

    def count(self, value: int, start: int, end: int) -> int:
        """Count the occurrences of ``value`` in the range ``[start, end)``."""
        lower, upper = self._descend(value, start, end)
        return int(upper - lower)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._descend(value, 0, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, value: int, start: int, end: int) -> np.ndarray:
        """Map the occurrences of ``value`` in ``[start, end)`` to their leaf-level range."""
        if value >> len(self.planes) or start >= end:
            return np.array([0, 0])
        bounds = np.array([start, end]).clip(0, self.size)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.follow(value >> shift & 1, bounds)
        return bounds
