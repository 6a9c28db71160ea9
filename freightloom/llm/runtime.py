"""Helpers for running batched text functions on executors and materializing intermediate results."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from freightloom.llm.arrays import run_starts
from freightloom.sources.files import Location
from freightloom.sources.scratch import materialize, scratch_folder

GROUP_BYTES = 1 << 19
MAX_BROADCAST_NUMBERS = 4_000_000
# Per-row overhead added to the text size, so that groups of empty texts are also bounded.
_ROW_BYTES = 512
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextGroups = Iterator[tuple[pa.RecordBatch, list[bytes]]]

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the application's Python workers, which may not have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, scratch_folder(spark, "code")) / f"{package.name}.zip"
    target.create_file(buffer.getvalue())
    sc.addPyFile(target.url())
    _shipped_app_ids.add(sc.applicationId)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 3 MB instead of the default 64 MB, unless a limit is already set.

    The JVM and Python each hold several off-heap copies of a batch, which count against the
    executor's memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(3 << 20))


@cache
def freeze_imports() -> None:
    """Exclude currently loaded objects from garbage collection. Runs once per Python worker.

    Workers run GC after every task, and traversing their modules can take as long as a short task.
    """
    gc.collect()
    gc.freeze()


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column, lit("")).cast("binary")


def _slice_by_bytes(texts: pa.Array, group_bytes: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``group_bytes`` by at most their last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = run_starts((np.cumsum(sizes) - sizes) // group_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def apply_text_udf(
    text: Column | str,
    func: Callable[[list[bytes]], Sequence],
    return_type: str,
    group_bytes: int = GROUP_BYTES,
) -> Column:
    """Apply ``func`` to small groups of texts in an Arrow UDF, returning one value per text."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[group].to_pylist())
            for group in _slice_by_bytes(texts, group_bytes)
        )
        chunks = [pa.array(result, arrow_type) for result in results]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return process_texts(encode_utf8(text))


def map_texts(
    df: DataFrame,
    func: Callable[[TextGroups], Iterator[pa.RecordBatch]],
    schema: str,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Stream each partition through ``func`` as small groups of rows and their ``text`` bytes."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[group]
            for batch in batches
            for group in _slice_by_bytes(batch["text"], group_bytes)
        )
        return func((chunk, chunk["text"].to_pylist()) for chunk in chunks)

    return df.withColumn("text", encode_utf8("text")).mapInArrow(
        process_partition, schema
    )


def join_by_id(docs: DataFrame, numbers: DataFrame, how: str) -> DataFrame:
    """Join documents on ``doc_id`` to a materialized table that has only numeric columns.

    Tables with at most ``MAX_BROADCAST_NUMBERS`` values are broadcast to avoid shuffling the text.
    """
    can_broadcast = numbers.count() * len(numbers.columns) <= MAX_BROADCAST_NUMBERS
    joined_df = docs.join(
        broadcast(numbers) if can_broadcast else numbers, "doc_id", how
    )
    if how in ("left_semi", "left_anti"):
        return joined_df.select(docs["*"])
    return joined_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete an action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, folder)
