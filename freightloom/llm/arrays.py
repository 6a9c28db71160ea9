"""NumPy helpers for hashing and for ragged arrays stored as contiguous runs."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    mixed = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_byte_view(data: bytes | np.ndarray, dtype: str | np.dtype) -> np.ndarray:
    """Return a sliding-window view with one ``dtype`` value starting at each byte offset."""
    count = memoryview(data).nbytes - np.dtype(dtype).itemsize + 1
    return np.ndarray((count,), dtype, data, strides=(1,))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run sizes into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum runs of non-negative integers; several times faster than ``add.reduceat`` on short runs."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1])


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash int64 keys bijectively (Fibonacci hashing), so the high bits depend on all key bits."""
    return (keys.view(np.uint64) * GOLDEN_GAMMA).view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort int64 values; several times faster than ``np.argsort`` if their high bits differ."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        return order[np.argsort(sorted_hashes, kind="stable")]
    return order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ``hash_keys`` order, and the inverse indices."""
    order = argsort_hashes(hash_keys(keys))
    starts = run_starts(keys[order])
    inverse = np.empty(len(keys), np.intp)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return order[starts], inverse


def match_keys(
    probe_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in both arrays. ``lookup_keys`` must be distinct."""
    if not len(lookup_keys):
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    probe_keys = hash_keys(probe_keys)
    lookup_keys = hash_keys(lookup_keys)
    probe_order = argsort_hashes(probe_keys)
    lookup_order = argsort_hashes(lookup_keys)
    probe_keys = probe_keys[probe_order]
    lookup_keys = lookup_keys[lookup_order]
    positions = np.searchsorted(lookup_keys[:-1], probe_keys)
    matches = np.flatnonzero(lookup_keys[positions] == probe_keys)
    return probe_order[matches], lookup_order[positions[matches]]


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by each array's per-key sums."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], *(
        np.add.reduceat(values[order], starts) for values in value_arrays
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each run of values."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(offsets * values[:1].nbytes, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
