"""An output folder of Parquet tables that follows the write-audit-publish pattern.

Data is always staged in a new folder that readers cannot see. Publishing adds a small, numbered
release manifest that lists the folders of every table. Multi-table commits are therefore atomic,
a failed job exposes no partial output, and no data is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightloom.session import run_concurrently
from freightloom.sources.files import Location
from freightloom.sources.scratch import scratch_folder

PARTITION_PREFIX = "partition_"
BLOOM_FILTER = "bloom_filter"
COMPRESSION = "zstd"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


@dataclass(frozen=True)
class WrittenTable:
    """A table's schema and its data folders, relative to the store root."""

    name: str
    schema: str
    folders: list[str]

    @classmethod
    def empty(cls, name: str, template_df: DataFrame) -> WrittenTable:
        """Create an empty table with the schema of ``template_df`` and no data files."""
        return cls(name, schema_ddl(template_df), [])

    def without(self, other: WrittenTable) -> WrittenTable:
        """Return a copy of this table that excludes the folders in ``other``."""
        return replace(self, folders=sorted(set(self.folders) - set(other.folders)))


def partition_of(folder: str) -> str:
    """Return the raw partition value from a folder path, or '' if it is unpartitioned."""
    return folder.partition(f"/{PARTITION_PREFIX}")[2].partition("=")[2]


class Store(Mapping[str, DataFrame]):
    """One release's tables by name: the latest when opened, or the last this instance published.

    ``notes`` holds small JSON metadata committed with the tables, such as a stream's last batch
    ID. A folder supports one writer at a time; publishing fails if another writer has committed
    a newer release. ``log`` selects a separate release log over the same folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, log: str = "_releases"
    ):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_folder(spark, "store")
        )
        self._log = Location(spark, f"{self.folder}/{log}")
        latest_file = self._log.last_name("*.json")
        manifest = (
            json.loads((self._log / latest_file).read_text()) if latest_file else {}
        )
        self.release: int = manifest.get("release", 0)
        self.notes: dict = manifest.get("notes", {})
        self.tables = {
            entry["name"]: WrittenTable(**entry) for entry in manifest.get("tables", [])
        }
        # Written tables are immutable, so cache each DataFrame to avoid listing its files again.
        self._last_read: dict[str, tuple[WrittenTable, DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(
                f"release {self.release} of {self.folder} has no table {name}"
            )
        return self.read(self.tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def read(self, table: WrittenTable) -> DataFrame:
        """Read a written table, whether or not it has been published."""
        cached_table, df = self._last_read.get(table.name, (None, None))
        if table != cached_table:
            reader = self.spark.read.schema(table.schema)
            if table.folders:
                reader = reader.option("basePath", f"{self.folder}/{table.name}")
            paths = [f"{self.folder}/{folder}" for folder in table.folders]
            df = reader.parquet(*paths).drop("write_id")
            self._last_read[table.name] = table, df
        return df

    def write(self, name: str, df: DataFrame) -> WrittenTable:
        """Write a DataFrame without publishing it, preserving the layout applied by ``layout``.

        If the last column's name starts with ``partition_``, the table is partitioned by it.
        """
        folder = f"{name}/write_id=w{uuid.uuid4().hex}"
        path = f"{self.folder}/{folder}"
        bloom_columns = [
            field.name for field in df.schema if field.metadata.get(BLOOM_FILTER)
        ]
        writer = df.write.options(
            **{f"parquet.bloom.filter.enabled#{c}": True for c in bloom_columns}
        )
        last_column = df.columns[-1]
        if last_column.startswith(PARTITION_PREFIX):
            writer.partitionBy(last_column).parquet(path, compression=COMPRESSION)
            folders = [
                f"{folder}/{partition}"
                for partition in Location(self.spark, path).names(f"{last_column}=*")
            ]
        else:
            writer.parquet(path, compression=COMPRESSION)
            folders = [folder]
        return WrittenTable(name, schema_ddl(df), folders)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, WrittenTable]:
        """Write several tables concurrently, without publishing them."""
        writes = {name: partial(self.write, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def read_all(self, tables: Mapping[str, WrittenTable]) -> dict[str, DataFrame]:
        return {name: self.read(table) for name, table in tables.items()}

    def appended(self, staged: WrittenTable) -> WrittenTable:
        """Return ``staged`` appended to the published table of the same name, if there is one."""
        return self.with_partitions(staged, replacing=())

    def append_all(self, tables: Mapping[str, DataFrame]) -> list[WrittenTable]:
        """Stage appends to several tables and return the new versions, ready to publish."""
        return [self.appended(staged) for staged in self.write_all(tables).values()]

    def with_partitions(
        self, staged: WrittenTable, replacing: Iterable
    ) -> WrittenTable:
        """Return the published table with the given partitions replaced by ``staged``, even if empty."""
        replaced_partitions = {
            _NULL_PARTITION if value is None else str(value) for value in replacing
        }
        published_folders = (
            self.tables[staged.name].folders if staged.name in self else []
        )
        retained_folders = [
            folder
            for folder in published_folders
            if partition_of(folder) not in replaced_partitions
        ]
        return replace(staged, folders=retained_folders + staged.folders)

    def emptied(self, names: Iterable[str]) -> dict[str, WrittenTable]:
        """Return truncated versions of the named tables, ready to publish. Skip missing tables."""
        return {
            name: replace(self.tables[name], folders=[])
            for name in names
            if name in self
        }

    def publish(self, tables: Iterable[WrittenTable], **notes) -> None:
        """Commit the tables atomically as a new release. Other tables and notes are unchanged."""
        merged_tables = self.tables | {table.name: table for table in tables}
        manifest = {
            "release": self.release + 1,
            "notes": self.notes | notes,
            "tables": [asdict(table) for table in merged_tables.values()],
        }
        content = json.dumps(manifest, indent=1).encode()
        (self._log / f"{manifest['release']:010d}.json").create_file(content)
        self.release, self.notes, self.tables = (
            manifest["release"],
            manifest["notes"],
            merged_tables,
        )

    def unused_folders(self) -> list[str]:
        """List folders used only by older releases or failed writes, for a retention job to review."""
        active_writes = {
            folder.split("/")[1]
            for table in self.tables.values()
            for folder in table.folders
        }
        return [
            f"{self.folder}/{name}/{write_folder}"
            for name in self.tables
            for write_folder in Location(self.spark, f"{self.folder}/{name}").names(
                "write_id=*"
            )
            if write_folder not in active_writes
        ]

    def save(self, **tables: DataFrame) -> Store:
        """Write tables and publish them atomically, replacing any with the same names."""
        self.publish(self.write_all(tables).values())
        return self

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish one table, then read it back."""
        self.publish([self.write(name, df)])
        return self[name]
