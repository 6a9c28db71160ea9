"""Read the input corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.sources.tables import SchemaMismatch

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read all columns of a table, raising ``SchemaMismatch`` if a required column is missing."""
    df = spark.read.parquet(f"{str(input_dir).rstrip('/')}/{table}.parquet")
    if missing := [name for name in REQUIRED_COLUMNS[table] if name not in df.columns]:
        raise SchemaMismatch(f"{table} lacks {', '.join(missing)}")
    return df
