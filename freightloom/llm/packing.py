"""Build training sequences by power-of-two decomposition, without padding or mixing documents.

Based on Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightloom.llm.arrays import to_binary_array, sizes_to_offsets
from freightloom.llm.runtime import TextGroups, map_texts
from freightloom.llm.tokenization import GROUP_BYTES, broadcast_encoder

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, bucket int, ids binary"
)
# Bit offset of the bucket in a sequence id. Lower bits identify chunks in up to 2^25 partitions.
_BUCKET_SHIFT = 58


def split_into_chunks(
    docs: DataFrame,
    max_length: int = 2048,
    eos_id: int = 1,
    vocabulary: str | None = None,
) -> DataFrame:
    """Split each document's token ids into chunks of power-of-two length, without a shuffle.

    Each document is tokenized and terminated with ``eos_id``. It yields as many ``max_length``
    chunks as fit, then one per set bit of the remaining length, longest first. Each chunk is a
    separate sequence. ``bucket`` is log2 of its ``length``, ``start`` is its token offset in the
    document, and ``ids`` holds its tokens as little-endian 32-bit integers. ``sequence_id`` is
    unique and sorts by bucket, but is not consecutive and depends on the input partitioning.

    A null or empty text yields one chunk containing only ``eos_id``. Rows are split independently,
    even if ``doc_id`` is null or duplicated.
    """
    if not 0 < max_length < 1 << 32 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two below 2^32")
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def chunk_partition(batches: TextGroups) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches:
            token_ids, doc_lengths = encoder.value.documents(texts, eos_id)
            doc_indices, buckets = _plan_chunks(doc_lengths, max_length)
            offsets = sizes_to_offsets(1 << buckets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices],
                    "length": np.diff(offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "bucket": buckets.astype(np.int32),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    id_expr = (
        f"shiftleft(bigint(bucket), {_BUCKET_SHIFT}) + monotonically_increasing_id()"
    )
    return map_texts(texts, chunk_partition, _CHUNK_SCHEMA, GROUP_BYTES).selectExpr(
        f"{id_expr} AS sequence_id", "*"
    )


def _plan_chunks(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length bucket of each chunk, in token order."""
    buckets = np.arange(max_length.bit_length())[::-1]
    counts = doc_lengths[:, None] >> buckets
    counts[:, 1:] &= 1
    doc_indices, bucket_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(buckets)
    )
    return doc_indices, buckets[bucket_indices]


def build_manifest(chunks: DataFrame) -> DataFrame:
    """Add each chunk's token id checksum and its ``offset`` in the sequence, which is always 0."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "ids",
    )


def write_buckets(chunks: DataFrame, output_dir: str) -> None:
    """Write chunks to a new Parquet directory, partitioned by bucket for same-length batching.

    Adaptive query execution splits large buckets into multiple files as needed.
    """
    chunks.hint("rebalance", "bucket").write.parquet(output_dir, None, "bucket", "zstd")
