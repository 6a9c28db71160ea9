"""Test helpers for writing input tables and inspecting query results."""

from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from freightloom.schemas import DECIMAL, SCHEMAS


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_table(path: Path, table_name: str, records: Iterable[dict]) -> None:
    """Write records to a Parquet file using the named table's schema.

    Omitted columns are null, except the sequence column, which defaults to the 1-based position.
    """
    schema = SCHEMAS[table_name]
    decimal_columns = [field.name for field in schema if field.dataType == DECIMAL]
    rows = [
        {schema.names[0]: position}
        | record
        | {
            key: Decimal(str(record[key]))
            for key in decimal_columns
            if record.get(key) is not None
        }
        for position, record in enumerate(records, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=to_arrow_schema(schema)), path)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (default: all) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def count_files_read(df: DataFrame, table_name: str) -> int:
    """Count the files the query scans from a stored table after partition pruning."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in map(scans.apply, range(scans.size()))
        if f"/{table_name}/" in scan.relation().location().rootPaths().head().toString()
    )


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
