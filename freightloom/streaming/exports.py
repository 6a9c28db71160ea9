"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import named
from freightloom.operators.frames import union_with_source_label, union_tables
from freightloom.sources import exports
from freightloom.sources.store import Store, WrittenTable
from freightloom.streaming.base import StreamJob, empty_tables


class ExportIngestStream(StreamJob):
    """Append each export file exactly once to the five typed tables and the quarantine table.

    Files must arrive atomically: write each elsewhere, then move it into the landing directory.
    The part files of an export may arrive at different times, and in any order.
    """

    def __init__(self, store: Store, labels: DataFrame | None = None):
        super().__init__(store)
        self.labels = labels

    def read(self, landing_dir: str) -> DataFrame:
        return exports.scan_exports(self.store.spark, landing_dir, stream=True)

    def prepare(self) -> list[WrittenTable]:
        tables = exports.empty_export_tables(self.store.spark)
        return [table for table in empty_tables(tables) if table.name not in self.store]

    def write_batch(self, batch_df: DataFrame) -> list[WrittenTable]:
        return exports.write_new_splits(self.store, batch_df, self.labels)

    def result(self) -> DataFrame:
        """Summarize loaded and quarantined rows per export type."""
        loaded_df = union_with_source_label(
            {
                kind: self.store[table_name].select("file_name", "load_seq")
                for kind, table_name in exports.EXPORT_KINDS.items()
            },
            "source_table",
        )
        quarantined_df = self.store[exports.QUARANTINE_TABLE].select(
            "source_table", "file_name"
        )
        return (
            union_tables([loaded_df, quarantined_df])
            .groupBy("source_table")
            .agg(
                *named(
                    loaded_rows="count(load_seq)",
                    quarantined_rows="count_if(load_seq IS NULL)",
                    file_count="count(DISTINCT file_name)",
                    first_load_seq="min(load_seq)",
                    last_load_seq="max(load_seq)",
                )
            )
        )
