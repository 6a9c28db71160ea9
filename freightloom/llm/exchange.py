"""Shuffle large numbers of small records by packing them into one row per batch and target shard.

With one Spark row per word or byte window, the row overhead would exceed the payload.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from freightloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    run_starts,
    sum_by_key,
)

# A task holds one shard in memory, and needs a few times that much while sorting it.
SHARD_BYTES = 32 << 20
LOAD_SAMPLE_FRACTION = 0.02
# Margin, in sampled records, that keeps sampling noise from being mistaken for skew.
_SAMPLING_NOISE = 100
# Runs with fewer records aren't worth the compression overhead.
_MIN_COMPRESSED_RUN = 200
# Records per chunk, sized so that their byte indices fit in the CPU cache.
_CACHED_RECORDS = 1 << 13

Records = dict[str, np.ndarray]


class RecordLayout:
    """A record schema in which each field has a fixed-width NumPy dtype."""

    def __init__(self, **fields):
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(
            ["shard long", *(f"`{name}` binary" for name in fields)]
        )
        self.record_bytes = sum(dtype.itemsize for dtype in self.fields.values())

    def pack(self, shard_ids: np.ndarray, **records: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one row per non-empty shard, with one binary column per field."""
        order, shard_ids, offsets = _sort_by_shard(shard_ids)
        columns = {
            name: to_binary_array(
                records[name].astype(dtype.base, copy=False).take(order, axis=0),
                offsets,
            )
            for name, dtype in self.fields.items()
        }
        return pa.record_batch({"shard": shard_ids, **columns})

    def unpack(self, batch: pa.Table | pa.RecordBatch) -> Records:
        return {
            name: _concat_runs(batch[name], dtype)
            for name, dtype in self.fields.items()
        }

    def overloads(self, sample_df: DataFrame, num_shards: int) -> np.ndarray:
        """Estimate the number of splits per shard so that none exceeds twice the mean load.

        ``sample_df`` holds packed records sampled from the input. It affects only load balancing.
        """
        name, dtype = next(iter(self.fields.items()))
        sizes = (
            sample_df.groupBy("shard").agg(F.sum(length(name)).alias("size")).toArrow()
        )
        loads = np.zeros(num_shards)
        loads[sizes["shard"].to_numpy()] = sizes["size"].to_numpy() / dtype.itemsize
        return (loads // (2 * loads.mean() + _SAMPLING_NOISE) + 1).astype(np.int32)


class CompressedLayout:
    """A layout that compresses long runs, for records that would otherwise use too much disk.

    ``small`` fields usually have few significant bytes, as do ``ascending`` fields after delta
    encoding. Both are byte-transposed before compression. The encoding is lossless for any values.
    """

    def __init__(
        self,
        layout: RecordLayout,
        small: Collection[str],
        ascending: Collection[str] = (),
    ):
        self.layout = layout
        self.ascending = ascending
        self.transposed = {*small, *ascending}
        self.schema = f"{layout.schema}, records int, compressed boolean"

    def pack(
        self, shard_ids: np.ndarray, level: int = 1, **records: np.ndarray
    ) -> pa.RecordBatch:
        batch = self.layout.pack(shard_ids, **records)
        codec = pa.Codec("zstd", level)
        should_compress = len(shard_ids) >= _MIN_COMPRESSED_RUN * len(batch)
        columns = dict(zip(batch.schema.names, batch.columns))
        for name, dtype in self.layout.fields.items():
            columns["records"] = (
                pc.binary_length(batch[name]).to_numpy() // dtype.itemsize
            )
            if should_compress:
                runs = (self._encoded(name, run.as_buffer()) for run in batch[name])
                compressed_runs = [codec.compress(run, asbytes=True) for run in runs]
                columns[name] = pa.array(compressed_runs, pa.binary())
        return pa.record_batch(
            {**columns, "compressed": np.full(len(batch), should_compress)}
        )

    def unpack(self, batch: pa.Table | pa.RecordBatch) -> Records:
        counts = batch["records"].to_pylist()
        flags = batch["compressed"].to_pylist()
        offsets = sizes_to_offsets(counts).tolist()
        codec = pa.Codec("zstd")
        records = {
            name: np.empty(offsets[-1], dtype)
            for name, dtype in self.layout.fields.items()
        }
        for name, values in records.items():
            for (start, end), run, is_compressed in zip(
                pairwise(offsets), batch[name].to_pylist(), flags
            ):
                if is_compressed:
                    decompressed = codec.decompress(
                        run, (end - start) * values.itemsize
                    )
                    values[start:end] = self._decoded(name, decompressed)
                else:
                    values[start:end] = np.frombuffer(run, values.dtype)
        return records

    def in_lots(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        """Yield unpacked records in chunks of up to roughly ``SHARD_BYTES``."""
        for batch in batches:
            sizes = (
                batch["records"].to_numpy().astype(np.int64) * self.layout.record_bytes
            )
            chunk_starts = run_starts(np.cumsum(sizes) // SHARD_BYTES).tolist()
            yield from (
                self.unpack(batch[start:end])
                for start, end in pairwise([*chunk_starts, len(batch)])
            )

    def sums(self, batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        """Group by the first field and incrementally sum the others, returning keys and sums."""
        totals = (np.zeros(0, np.int64),) * len(self.layout.fields)
        for records in self.in_lots(batches):
            totals = sum_by_key(*map(np.append, totals, records.values()))
        return totals

    def _encoded(self, name: str, run: pa.Buffer) -> bytes:
        values = np.frombuffer(run, self.layout.fields[name])
        if name in self.ascending:
            values = np.append(values[:1], np.diff(values))
        if name in self.transposed:
            values = np.ascontiguousarray(
                values.view(np.uint8).reshape(len(values), -1).T
            )
        return values.tobytes()

    def _decoded(self, name: str, run: pa.Buffer) -> np.ndarray:
        dtype = self.layout.fields[name]
        raw_bytes = np.frombuffer(run, np.uint8)
        if name in self.transposed:
            raw_bytes = np.stack(raw_bytes.reshape(dtype.itemsize, -1), axis=1).ravel()
        return (
            np.cumsum(raw_bytes.view(dtype))
            if name in self.ascending
            else raw_bytes.view(dtype)
        )


class TrimmedLayout:
    """A layout for 64-bit integer records that omits zero bytes and needs no per-shard processing.

    Each field has a few shapes, narrowest first: bit masks selecting the bytes to serialize. A
    value uses the first shape that fits, falling back to all eight bytes. The ``repeated`` field is
    written only when it changes. One tag byte per record stores the choice made for each field.
    """

    _CHANGED = 128

    def __init__(self, repeated: str, **shapes: Sequence[int]):
        self.repeated = repeated
        names = [*shapes, repeated, "shapes"]
        self.schema = ", ".join(["shard long", *(f"`{name}` binary" for name in names)])
        self._tables = {}
        byte_values = np.arange(256)
        stride = 1
        for name, field_shapes in shapes.items():
            masks = np.array([*field_shapes, 0xFF], np.uint8)
            tag_table = (byte_values[:, None] & ~masks == 0).argmax(axis=1) * stride
            shape_by_tag = masks[byte_values % self._CHANGED // stride % len(masks)]
            mask_table = np.unpackbits(shape_by_tag, bitorder="little")
            self._tables[name] = tag_table.astype(np.uint8), mask_table.view(np.uint64)
            stride *= len(masks)
        if stride > self._CHANGED:
            raise ValueError("too many combinations of shapes for one byte")

    def pack(self, shard_ids: np.ndarray, **records: np.ndarray) -> pa.RecordBatch:
        order, shard_ids, offsets = _sort_by_shard(shard_ids)
        repeated = records[self.repeated].take(order)
        is_changed = repeated != np.roll(repeated, 1)
        is_changed[offsets[:-1]] = True
        indices = np.flatnonzero(is_changed)
        tags = is_changed * np.uint8(self._CHANGED)
        columns = {
            self.repeated: to_binary_array(
                repeated.take(indices), np.searchsorted(indices, offsets)
            )
        }
        for name, (tag_table, mask_table) in self._tables.items():
            raw_bytes = records[name].take(order).view(np.uint8)
            field_tags = tag_table.take(np.packbits(raw_bytes != 0, bitorder="little"))
            indices = np.flatnonzero(mask_table.take(field_tags).view(bool))
            columns[name] = to_binary_array(
                raw_bytes.take(indices), np.searchsorted(indices, 8 * offsets)
            )
            tags += field_tags
        fields = {name: columns[name] for name in (*self._tables, self.repeated)}
        return pa.record_batch(
            {"shard": shard_ids, **fields, "shapes": to_binary_array(tags, offsets)}
        )

    def unpack(self, batch: pa.Table | pa.RecordBatch) -> Records:
        records = {}
        tags = _concat_runs(batch["shapes"], np.uint8)
        for name, (_, mask_table) in self._tables.items():
            values = np.zeros(len(tags), np.int64)
            payload = _concat_runs(batch[name], np.uint8)
            for start in range(0, len(tags), _CACHED_RECORDS):
                chunk = slice(start, start + _CACHED_RECORDS)
                indices = np.flatnonzero(mask_table.take(tags[chunk]).view(bool))
                values[chunk].view(np.uint8)[indices], payload = (
                    payload[: len(indices)],
                    payload[len(indices) :],
                )
            records[name] = values
        run_ids = np.cumsum(tags >= self._CHANGED) - 1
        return records | {
            self.repeated: _concat_runs(batch[self.repeated], np.int64).take(run_ids)
        }


def _sort_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by shard, the ids of non-empty shards, and their offsets."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    starts = run_starts(shard_ids)
    return order, shard_ids[starts].astype(np.int64), np.append(starts, len(shard_ids))


def _concat_runs(runs: pa.Array | pa.ChunkedArray, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(runs.to_pylist()), kind)


def select(records: Records, indices: np.ndarray) -> Records:
    """Return the records at the given indices."""
    return {name: values.take(indices, axis=0) for name, values in records.items()}


def estimate_num_shards(spark: SparkSession, n_bytes: float) -> int:
    """Return the shard count needed to hold ``n_bytes`` at up to ``SHARD_BYTES`` each on average.

    There is at least one shard per shuffle partition. A task processes its shards sequentially, so
    its memory use is independent of the corpus size and the session configuration.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(n_bytes / SHARD_BYTES))


def estimate_num_shards_for_passes(
    spark: SparkSession, n_bytes: float, passes: int
) -> int:
    """Return ``estimate_num_shards`` rounded up so the shards divide evenly across passes."""
    return passes * math.ceil(estimate_num_shards(spark, n_bytes) / passes)


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one terminator byte per row."""
    return df.selectExpr("sum(zeroifnull(octet_length(text)) + 1L)").first()[0] or 0
