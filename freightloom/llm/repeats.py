"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Suffixes are sorted on their first ``window`` bytes only, so the groups that remain tied are exactly
the duplicate windows. The leading digit of the radix sort is the window's minimizer. Spark's shuffle
performs that pass, and each shard then runs the remaining passes over the raw bytes. Adjacent
suffixes that share a minimizer are shuffled together as one contiguous byte range, a *segment*.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from freightloom.llm import radix
from freightloom.llm.arrays import (
    sliding_byte_view,
    sizes_to_offsets,
    mix64,
    run_starts,
    expand_runs,
)
from freightloom.llm.exchange import (
    LOAD_SAMPLE_FRACTION,
    RecordLayout,
    Records,
    select,
    estimate_num_shards,
    count_text_bytes,
)
from freightloom.llm.runtime import TextGroups, map_texts, settle
from freightloom.operators.joins import lookup_join
from freightloom.sources.scratch import work_folder

_GROUP_BYTES = 1 << 22
# Compute minimizers in chunks of this many windows so that the arrays fit in the CPU cache.
_STRIDE = 1 << 15
_MAX_OWNER_ID = (1 << 63) - 1
_SPAN_SCHEMA = "owner long, version long, span long"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, passes: int = 4
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a lower id.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as offsets into the
    UTF-8 text, and the ``kept`` bytes, which may contain partial characters at span boundaries.
    Duplicates are detected on the original input and never cross document boundaries. Null text
    is treated as empty. Rows that share an id are not deduplicated against each other, and null
    ids sort last.

    Segments total several times the input size, so they are sorted in ``passes`` scans, each
    covering a subset of the minimizers. This limits peak disk usage without affecting the result.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be positive")
    spark = docs.sparkSession
    keyed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce(bigint(doc_id), {_MAX_OWNER_ID}) AS owner",
        "crc32(binary(coalesce(text, ''))) AS version",
        "text",
    )
    sorter = SuffixSort.sized_for(keyed_df, window, passes)

    with work_folder(spark) as folder:
        pass_spans = [
            settle(sorter.repeated_spans(keyed_df, turn), folder)
            for turn in range(passes)
        ]
        by_document = reduce(DataFrame.union, pass_spans).groupBy("owner", "version")
        spans_df = settle(by_document.agg(collect_set("span").alias("spans")))
    return map_texts(
        lookup_join(keyed_df, spans_df, ["owner", "version"]),
        _remove_spans_from_batches,
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class SuffixSort:
    """Distributed suffix sort. ``is_crowded`` flags shards skewed by a frequent minimizer."""

    window: int
    passes: int
    is_crowded: np.ndarray

    @classmethod
    def sized_for(cls, df: DataFrame, window: int, passes: int) -> "SuffixSort":
        """Create a sort with enough shards for the input, detecting skewed shards from a sample."""
        sorter = cls(window, passes, np.zeros(0, bool))
        # On average, a minimizer is selected by half of the windows that contain it.
        n_segments = 2 * count_text_bytes(df) / (window - sorter.gram + 2)
        shards_per_pass = estimate_num_shards(
            df.sparkSession, n_segments * sorter.layout.record_bytes / passes
        )
        sorter = replace(sorter, is_crowded=np.zeros(passes * shards_per_pass, bool))
        sample_df = sorter.deal(df.sample(LOAD_SAMPLE_FRACTION, seed=0), turn=None)
        return replace(
            sorter, is_crowded=sorter.layout.overloads(sample_df, sorter.shards) > 1
        )

    @property
    def shards(self) -> int:
        return len(self.is_crowded)

    @property
    def gram(self) -> int:
        """Minimizer length in bytes. Larger values give fewer chance matches but more segments."""
        return max(1, 2 * self.window // 5)

    @property
    def width(self) -> int:
        """Bytes needed to hold all windows around one minimizer, rounded up to a multiple of 8."""
        return -(-(2 * self.window - self.gram) // 8) * 8

    @cached_property
    def layout(self) -> RecordLayout:
        """Record layout of a segment.

        ``version`` distinguishes texts that share an id. ``settled`` means that all of the
        segment's windows are known duplicates.
        """
        return RecordLayout(
            lead="<u4",
            owner="<i8",
            version="<u4",
            start="<i4",
            windows="<i4",
            settled=bool,
            text=("<u8", (self.width // 8,)),
        )

    def repeated_spans(self, df: DataFrame, turn: int) -> DataFrame:
        def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pending = []
            for batch in batches:
                segments = self.layout.unpack(batch)
                is_duplicate = segments["settled"] | self._has_earlier_twin(segments)
                yield self._spans(select(segments, np.flatnonzero(is_duplicate)))
                pending.append(select(segments, np.flatnonzero(~is_duplicate)))
            remaining = {
                name: np.concatenate([chunk[name] for chunk in pending])
                for name in pending[0]
            }
            yield self._spans(self._repeated_windows(remaining))

        return (
            self.deal(df, turn).groupBy("shard").applyInArrow(sort_shard, _SPAN_SCHEMA)
        )

    def deal(self, df: DataFrame, turn: int | None) -> DataFrame:
        """Partition and pack the segments for pass index ``turn``, or for all passes if None.

        Duplicate segments within a group of documents are resolved map-side and partitioned by
        document, so a passage reaches its minimizers' shards once per group, not once per copy.
        """

        def pack_segments(groups: TextGroups) -> Iterator[pa.RecordBatch]:
            for batch, texts in groups:
                shards, segments = self._segments(batch, texts, turn)
                is_duplicate = segments["settled"] = self._has_earlier_twin(segments)
                segments["text"][is_duplicate] = 0
                shards[is_duplicate] = self._spread(
                    mix64(segments["owner"][is_duplicate].view("<u8")), turn
                )
                is_skewed = self.is_crowded[shards] & ~is_duplicate
                if is_skewed.any():
                    exploded = self._single_windows(
                        select(segments, np.flatnonzero(is_skewed))
                    )
                    hashes = radix.hash_rows(exploded["text"])
                    yield self.layout.pack(
                        self._spread(hashes, turn), **exploded | {"lead": hashes}
                    )
                    shards = shards[~is_skewed]
                    segments = select(segments, np.flatnonzero(~is_skewed))
                yield self.layout.pack(shards, **segments)

        # Sort so that a retried task forms the same groups and resolves the same duplicates.
        sorted_df = df.select("owner", "version", "text").sortWithinPartitions(
            "owner", "version"
        )
        return map_texts(sorted_df, pack_segments, self.layout.schema, _GROUP_BYTES)

    def _spread(self, hashes: np.ndarray, turn: int | None) -> np.ndarray:
        """Map each hash to a shard of pass index ``turn``, or to any shard if None."""
        shards = ((hashes >> 32) * np.uint64(self.shards) >> 32).view(np.int64)
        return shards if turn is None else shards - shards % self.passes + turn

    def _segments(
        self, batch: pa.RecordBatch, texts: list[bytes], turn: int | None
    ) -> tuple[np.ndarray, Records]:
        data = b"".join([*texts, bytes(self.width), radix.PADDING])
        doc_offsets = sizes_to_offsets([len(text) for text in texts])
        starts, hashes = self._minimizer_runs(data, doc_offsets)
        ends = np.append(starts[1:], doc_offsets[-1])[: len(starts)]
        if turn is not None:
            selected = np.flatnonzero(self._spread(hashes, None) % self.passes == turn)
            starts = starts[selected]
            ends = ends[selected]
            hashes = hashes[selected]
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        ends = np.minimum(ends, doc_offsets[doc_idx + 1] - self.window + 1)

        max_windows = self.width - self.window + 1
        run_idx, chunk_idx = expand_runs(-(-(ends - starts).clip(min=0) // max_windows))
        starts = starts[run_idx] + chunk_idx * max_windows
        doc_idx = doc_idx[run_idx]
        hashes = hashes[run_idx]
        window_counts = np.minimum(ends[run_idx] - starts, max_windows)
        return self._spread(hashes, None), {
            "lead": hashes.astype(np.uint32),
            "owner": batch["owner"].to_numpy()[doc_idx],
            "version": batch["version"].to_numpy()[doc_idx],
            "start": starts - doc_offsets[doc_idx],
            "windows": window_counts,
            "settled": np.zeros(len(starts), bool),
            "text": self._texts(data, starts, window_counts),
        }

    def _minimizer_runs(
        self, data: bytes, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each run of a document's windows that share a minimizer."""
        starts = [np.zeros(0, np.int64)]
        run_minimizers = [np.zeros(0, np.uint64)]
        for offset in range(0, doc_offsets[-1], _STRIDE):
            n_windows = min(_STRIDE, doc_offsets[-1] - offset)
            minimizers = radix.compute_minimizers(
                data, offset, n_windows, self.window, self.gram
            )
            is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
            is_run_start[
                doc_offsets[
                    slice(*np.searchsorted(doc_offsets, [offset, offset + n_windows]))
                ]
                - offset
            ] = True
            indices = np.flatnonzero(is_run_start)
            starts.append(offset + indices)
            run_minimizers.append(minimizers[indices])
        return np.concatenate(starts), mix64(np.concatenate(run_minimizers))

    def _texts(
        self, data: bytes, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Extract the bytes covered by each segment's windows, zero-padded to ``width``."""
        lengths = np.arange(self.window - 1, self.width + 1)
        masks = ((np.arange(self.width) < lengths[:, None]) * np.uint8(0xFF)).view(
            "<u8"
        )
        segment_bytes = sliding_byte_view(data, f"V{self.width}")[starts]
        return segment_bytes.view("<u8").reshape(-1, self.width // 8) & masks.take(
            window_counts, axis=0
        )

    def _has_earlier_twin(self, segments: Records) -> np.ndarray:
        """Flag unresolved segments that exactly duplicate a segment of an earlier document."""
        pending_idx = np.flatnonzero(~segments["settled"])
        leads = (
            segments["lead"][pending_idx].astype(np.int64) << 31
            | segments["windows"][pending_idx]
        )
        is_duplicate = np.zeros(len(segments["settled"]), bool)
        if len(pending_idx):
            texts = segments["text"]
            owners = segments["owner"][pending_idx]
            is_duplicate[pending_idx] = radix.mark_duplicate_suffixes(
                texts, pending_idx * self.width, self.width, owners, leads
            )
        return is_duplicate

    def _repeated_windows(self, segments: Records) -> Records:
        """Find the runs of windows in a shard's segments that also occur in an earlier document."""
        indices = np.arange(len(segments["lead"]))
        candidates, _ = radix.sort_multi_owner_groups(
            indices, segments["lead"], segments["owner"]
        )
        segments = select(segments, candidates)
        data = segments.pop("text").tobytes() + radix.PADDING
        segment_idx, offsets = expand_runs(segments["windows"])
        owners = segments["owner"][segment_idx]
        leads = segments["lead"][segment_idx]
        is_duplicate = radix.mark_duplicate_suffixes(
            data, segment_idx * self.width + offsets, self.window, owners, leads
        )

        segment_idx = segment_idx[is_duplicate]
        offsets = offsets[is_duplicate]
        start_idx = run_starts(
            segment_idx * 2 * self.width + offsets - np.arange(len(segment_idx))
        )
        runs = select(segments, segment_idx[start_idx])
        run_lengths = np.diff(start_idx, append=len(segment_idx))
        return runs | {
            "start": runs["start"] + offsets[start_idx],
            "windows": run_lengths,
        }

    def _single_windows(self, segments: Records) -> Records:
        """Explode segments into one per window, so each can be partitioned by its full content."""
        data = segments["text"].tobytes() + bytes(self.width)
        segment_idx, offsets = expand_runs(segments["windows"])
        exploded = select(segments, segment_idx)
        ones = np.ones(len(segment_idx), np.int32)
        texts = self._texts(data, segment_idx * self.width + offsets, ones)
        return exploded | {
            "start": exploded["start"] + offsets,
            "windows": ones,
            "text": texts,
        }

    def _spans(self, segments: Records) -> pa.RecordBatch:
        """Return each segment's byte range, packed into an int64 as ``start << 32 | end``."""
        starts = segments["start"].astype(np.int64)
        ends = starts + segments["windows"] + self.window - 1
        versions = segments["version"].astype(np.int64)
        return pa.record_batch(
            {
                "owner": segments["owner"],
                "version": versions,
                "span": starts << 32 | ends,
            }
        )


def _remove_spans_from_batches(groups: TextGroups) -> Iterator[pa.RecordBatch]:
    for batch, texts in groups:
        merged_spans = [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(merged_spans, _SPAN_LIST_TYPE),
                "kept": [
                    _remove_spans(text, spans)
                    for text, spans in zip(texts, merged_spans)
                ],
            }
        )


def _merge_spans(packed_spans: list[int]) -> list[tuple[int, int]]:
    merged = []
    for span in sorted(packed_spans):
        start, end = divmod(span, 1 << 32)
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[0::2], offsets[1::2]))
