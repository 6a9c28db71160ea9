"""Read and validate input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightloom.schemas import RAW_TABLES, SCHEMAS
from freightloom.session import run_concurrently
from freightloom.sources.files import Location
from freightloom.sources.store import Store


class SchemaMismatch(ValueError):
    """An input table is missing, or a declared column is missing or has the wrong type."""


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """List mismatches against the table's declared schema. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    return [
        f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]


class InputTables(Mapping[str, DataFrame]):
    """An input folder's tables by name, each opened once on first use with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.spark.read.schema(SCHEMAS[table]).parquet(
                self.path(table)
            )
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def as_stored(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read the tables with all stored columns, including undeclared ones, as backups require."""
        reads = {
            name: partial(self.spark.read.parquet, self.path(name)) for name in tables
        }
        return run_concurrently(self.spark, reads)

    def checked(self, tables: Collection[str] = RAW_TABLES) -> dict[str, DataFrame]:
        """Validate and return the stored tables, or raise ``SchemaMismatch`` listing the errors."""
        paths = [self.path(name) for name in tables]
        errors = [
            f"{path} does not exist"
            for path in paths
            if not Location(self.spark, path).exists()
        ]
        stored_tables = {} if errors else self.as_stored(tables)
        for name, df in stored_tables.items():
            errors += find_schema_errors(name, df.schema)
        if errors:
            raise SchemaMismatch("; ".join(errors))
        return stored_tables

    def fingerprint(self, tables: Iterable[str] = RAW_TABLES) -> str:
        """Return a file metadata hash that changes when a file is added, removed or rewritten."""
        files_df = self.spark.read.load(
            [self.path(table) for table in tables],
            format="binaryFile",
            recursiveFileLookup=True,
        )
        return files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]


def open_tables(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    """Open the folder's latest release, falling back to its input tables if it has none."""
    store = Store(spark, folder)
    return store if store.release else InputTables(spark, folder)
