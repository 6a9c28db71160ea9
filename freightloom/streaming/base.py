"""Base class and helpers for streaming jobs: input, checkpointing, and exactly-once output."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightloom.operators.frames import create_literal_df
from freightloom.operators.joins import lookup_join
from freightloom.schemas import SCHEMAS
from freightloom.sources.files import Location
from freightloom.sources.layout import prune_by_keys, cluster_by_range
from freightloom.sources.store import Store, WrittenTable, partition_of


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as one release of its store.

    The batch ID is committed with the tables. If Spark replays a batch after a crash, it is
    skipped if already committed. Otherwise none of its output is visible, and it is reprocessed.
    """

    appends_per_merge = 16
    # Clustering columns per table, so that a batch can skip most of the data when reading.
    clustering: Mapping[str, Sequence[str]] = {}

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def read(self, landing_dir: str) -> DataFrame:
        """Return the streaming input DataFrame."""

    def prepare(self) -> Iterable[WrittenTable]:
        """Write the initial tables needed by the first batch."""
        return []

    @abstractmethod
    def write_batch(self, batch_df: DataFrame) -> Iterable[WrittenTable]:
        """Write the tables that a batch changes."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from saved progress. Look for files ``every`` so often, or stop when done."""
        checkpoint = Location(self.store.spark, f"{self.store.folder}/_stream")
        if "last_batch" not in self.store.notes:
            self.store.publish(self.prepare(), last_batch=-1)
        elif self.store.notes["last_batch"] >= 0 and not checkpoint.exists():
            # Spark would restart batch IDs at 0, and new batches would be skipped as replays.
            raise RuntimeError(
                f"the stream's saved progress in {checkpoint.path} is missing"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.read(landing_dir)
            .writeStream.foreachBatch(self.apply_once)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint.path).start()

    def drain(self, landing_dir: str) -> None:
        """Process all available files, then stop."""
        self.start(landing_dir).awaitTermination()

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.notes["last_batch"]:
            tables = [
                self._merged(table, batch_id + 1)
                for table in self.write_batch(batch_df)
            ]
            self.store.publish(tables, last_batch=batch_id)

    def arranged(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            name: (
                cluster_by_range(df, self.clustering[name])
                if name in self.clustering
                else df
            )
            for name, df in tables.items()
        }

    def _merged(self, table: WrittenTable, batch_count: int) -> WrittenTable:
        """Apply tiered compaction to a table's latest appends, ``appends_per_merge`` per tier.

        The folder count and write amplification then grow only logarithmically.
        In a partitioned table, each partition is compacted once it reaches the append threshold.
        """
        append_counts = Counter(map(partition_of, table.folders))
        if "" in append_counts:
            num_folders = 1
            while batch_count % self.appends_per_merge == 0:
                batch_count //= self.appends_per_merge
                num_folders += self.appends_per_merge - 1
            to_compact = table.folders[-num_folders:]
        else:
            fragmented = {
                part
                for part, count in append_counts.items()
                if count >= self.appends_per_merge
            }
            to_compact = [
                folder for folder in table.folders if partition_of(folder) in fragmented
            ]
        if len(to_compact) < 2:
            return table
        df = self.store.read(replace(table, folders=to_compact))
        compacted = self.store.write_all(self.arranged({table.name: df}))[table.name]
        return replace(
            table,
            folders=[f for f in table.folders if f not in to_compact]
            + compacted.folders,
        )

    def landed(self, landing_dir: str, table_name: str) -> DataFrame:
        """Stream Parquet files recursively from ``<landing_dir>/<table_name>``."""
        reader = self.store.spark.readStream.schema(SCHEMAS[table_name])
        return reader.parquet(f"{landing_dir}/{table_name}", recursiveFileLookup=True)

    def no_rows(self, table_name: str) -> DataFrame:
        """Return an empty DataFrame with an input table's schema, used to derive output schemas."""
        return create_literal_df(self.store.spark, [], SCHEMAS[table_name].toDDL())


def empty_tables(templates: Mapping[str, DataFrame]) -> list[WrittenTable]:
    """Return empty tables with the names and schemas of ``templates``."""
    return [WrittenTable.empty(name, df) for name, df in templates.items()]


def unseen(
    incoming_df: DataFrame, seen_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``seen_df``, using null-safe equality.

    Expects one incoming row per key. The history is pruned by the batch's values of the first key,
    then semi-joined to the batch's keys. For a small batch, Spark broadcasts them to avoid a shuffle.
    """
    batch_keys_df = incoming_df.select(*keys)
    history_df = prune_by_keys(seen_df, batch_keys_df, keys[0]).select(*keys)
    duplicates_df = lookup_join(
        history_df, batch_keys_df, keys, "left_semi", nulls_match=True
    )
    return lookup_join(incoming_df, duplicates_df, keys, "left_anti", nulls_match=True)
