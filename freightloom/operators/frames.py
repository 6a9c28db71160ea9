"""Helpers to union DataFrames and create small ones for settings or results."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union tables, adding a leading ``label`` column with each row's source table name."""
    return union_tables(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from records, avoiding ``createDataFrame``'s Python workers."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))
