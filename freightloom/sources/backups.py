"""Create write-once backups and restore working tables from them."""

from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from freightloom.session import run_concurrently
from freightloom.sources.store import Store, WrittenTable


class UnusableBackup(RuntimeError):
    """Raised when a backup was never completed or has since lost rows."""


def backup_name(table: str) -> str:
    return f"{table}_backup"


def backup_tables(store: Store, tables: Mapping[str, DataFrame]) -> list[str]:
    """Create a full backup of each table that lacks one and return those tables' names.

    A backup exists only once it is published, so a partial write is treated as missing.
    """
    backups = run_concurrently(
        store.spark,
        {
            name: partial(_write_backup, store, name, df)
            for name, df in tables.items()
            if backup_name(name) not in store
        },
    )
    if backups:
        row_counts = {name: row_count for name, (_, row_count) in backups.items()}
        store.publish(
            (written for written, _ in backups.values()),
            backup_rows=store.notes.get("backup_rows", {}) | row_counts,
        )
    return list(backups)


def _write_backup(
    store: Store, table: str, rows: DataFrame
) -> tuple[WrittenTable, int]:
    observation = Observation()
    written = store.write(
        backup_name(table), rows.observe(observation, count("*").alias("rows"))
    )
    return written, observation.get["rows"]


def read_backup(store: Store, table: str) -> DataFrame:
    """Read a table's backup and verify its row count against the count recorded at write time."""
    if backup_name(table) not in store:
        raise UnusableBackup(f"{table} has no complete backup in {store.folder}")
    try:
        backup_df = store[backup_name(table)]
    except AnalysisException as error:
        raise UnusableBackup(f"the files of the backup of {table} are gone") from error
    actual_count = backup_df.count()
    expected_count = store.notes["backup_rows"][table]
    if actual_count != expected_count:
        raise UnusableBackup(
            f"the backup of {table} has {actual_count} of its {expected_count} rows"
        )
    return backup_df


def restore_table(store: Store, table: str, target: Store | None = None) -> None:
    """Replace the working table in ``target`` (default: ``store``) with its backup."""
    (store if target is None else target).stored(table, read_backup(store, table))
