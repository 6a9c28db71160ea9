"""Store a corpus of token ids as wavelet matrices, with one compressed file per shard.

``shards/`` has one Zstandard-compressed Parquet file per shard. Its single row holds the bit planes
and the document ids and lengths, so each file can serve access, count and locate queries alone.
``offsets/`` records the start position of each shard in the corpus, and is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from freightloom.llm.arrays import to_binary_array, sizes_to_offsets
from freightloom.llm.runtime import (
    TextGroups,
    map_texts,
    releasing_shuffles,
    ship_package,
)
from freightloom.llm.tokenization import GROUP_BYTES, TOKEN_DTYPE, broadcast_encoder
from freightloom.llm.wavelet_matrix import BitPlane, WaveletMatrix
from freightloom.operators.ordered import assign_range_blocks, running_totals

_SHARD_SCHEMA = (
    "n_tokens long, doc_ids array<long>, doc_tokens array<long>, planes array<binary>"
)
_END_OF_CORPUS = (1 << 63) - 1


@dataclass(frozen=True)
class Shard:
    """An in-memory shard with its corpus offset (``start``) and document offsets (``bounds``)."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def from_row(
        cls, batch: pa.RecordBatch | pa.Table, row: int = 0, start: int = 0
    ) -> Shard:
        """Deserialize a stored row, e.g. one read from a shard file with ``pyarrow.parquet``."""
        n_tokens = batch["n_tokens"][row].as_py()
        planes = [BitPlane(packed, n_tokens) for packed in batch["planes"][row].as_py()]
        bounds = sizes_to_offsets(batch["doc_tokens"][row].values.to_numpy())
        return cls(start, batch["doc_ids"][row].values, bounds, WaveletMatrix(planes))


class TokenStore:
    """A stored corpus. Positions index the tokens of all documents, in ascending ``doc_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int = 2,
        vocabulary: str | None = None,
        shard_tokens: int = 1 << 21,
    ) -> TokenStore:
        """Tokenize each document, append ``end_id`` and write the result to a new folder.

        Shards hold whole documents and are flushed soon after reaching ``shard_tokens``. Null or
        empty text encodes to just ``end_id``. Null ``doc_id`` rows sort first; rows with duplicate
        ids are all written, ordered by text hash. Empty input produces a store with no shards.
        """
        store = cls(docs.sparkSession, folder)
        encoder = broadcast_encoder(store.spark, vocabulary)

        def build_shards(groups: TextGroups) -> Iterator[pa.RecordBatch]:
            buffer = []
            for rows, texts in groups:
                buffer.append(
                    (
                        rows["doc_id"].to_pylist(),
                        *encoder.value.documents(texts, end_id),
                    )
                )
                if sum(len(token_ids) for _, token_ids, _ in buffer) >= shard_tokens:
                    yield _build_shard_row(*zip(*buffer))
                    buffer = []
            if buffer:
                yield _build_shard_row(*zip(*buffer))

        sort_keys = ["doc_id", "tie"]
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "xxhash64(text) AS tie", "text"
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = map_texts(
            sorted_texts, build_shards, _SHARD_SCHEMA, min(GROUP_BYTES, shard_tokens)
        )
        writer = shards.withColumn("shard", monotonically_increasing_id()).write
        with releasing_shuffles(store.spark):
            writer.options(maxRecordsPerFile=1, compression="zstd").parquet(
                f"{folder}/shards"
            )

        sizes = assign_range_blocks(
            store._shards().select("shard", "n_tokens"), [], ["shard"]
        )
        totals = running_totals(sizes, [], ["shard"], so_far="n_tokens")
        totals.selectExpr("shard", "so_far - n_tokens AS start").write.parquet(
            f"{folder}/offsets"
        )
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_shard(shard: Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary_array(
                    shard.matrix.decode().astype(TOKEN_DTYPE), shard.bounds
                ),
            }

        return self._ask(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each ``position``, ignoring positions outside the corpus."""
        targets = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard) -> dict:
            hits = targets[
                (targets >= shard.start) & (targets < shard.start + shard.matrix.size)
            ]
            return {"position": hits, "token": shard.matrix.access(hits - shard.start)}

        min_position = min(positions, default=0)
        max_position = max(positions, default=-1)
        return self._ask(
            lookup_tokens, "position long, token long", min_position, max_position + 1
        )

    def counts(
        self, tokens: Sequence[int], start: int = 0, end: int = _END_OF_CORPUS
    ) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` in the position range ``[start, end)``.

        Tokens with no occurrences are omitted.
        """
        targets = sorted(set(tokens))

        def count_tokens(shard: Shard) -> dict:
            local_range = start - shard.start, end - shard.start
            counts = [shard.matrix.count(token, *local_range) for token in targets]
            return {
                "token": np.array(targets, np.int64),
                "found": np.array(counts, np.int64),
            }

        per_shard = self._ask(
            count_tokens, "token long, found long", start, end
        ).filter("found > 0")
        return per_shard.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def locate_token(shard: Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._ask(locate_token, "position long, doc_id long, offset long")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, shard long").parquet(
            f"{self.folder}/shards"
        )

    def _ask(
        self,
        query_fn: Callable[[Shard], dict],
        schema: str,
        start: int = 0,
        end: int = _END_OF_CORPUS,
    ) -> DataFrame:
        """Apply ``query_fn`` to each shard that overlaps the position range ``[start, end)``."""
        ship_package(self.spark)
        offsets = self.spark.read.schema("shard long, start long").parquet(
            f"{self.folder}/offsets"
        )
        if (start, end) != (0, _END_OF_CORPUS):
            # Literal bounds allow predicate pushdown, so the scan skips the other shards' planes.
            first_shard, last_shard = offsets.selectExpr(
                f"coalesce(max(shard) FILTER (WHERE start <= {start}), 0)",
                f"coalesce(max(shard) FILTER (WHERE start < {end}), -1)",
            ).first()
            offsets = offsets.filter(col("shard").between(first_shard, last_shard))

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, offset in enumerate(batch["start"].to_pylist()):
                    yield pa.record_batch(query_fn(Shard.from_row(batch, row, offset)))

        return self._shards().join(offsets, "shard").mapInArrow(query_partition, schema)


def _build_shard_row(
    doc_ids: Sequence[list],
    token_ids: Sequence[np.ndarray],
    doc_lengths: Sequence[np.ndarray],
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    int64_list = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "n_tokens": [matrix.size],
            "doc_ids": pa.array(
                [[doc_id for group in doc_ids for doc_id in group]], int64_list
            ),
            "doc_tokens": pa.array([np.concatenate(doc_lengths)], int64_list),
            "planes": [[plane.packed for plane in matrix.planes]],
        }
    )
