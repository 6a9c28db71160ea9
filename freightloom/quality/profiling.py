"""Column profiling with exact counts."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.text import trim_lower
from freightloom.operators.frames import union_with_source_label, create_literal_df
from freightloom.schemas import TEXT
from freightloom.session import limit_split_size, using_settings
from freightloom.sources.scratch import materialize

CELLS_PER_PARTITION = 2_000_000
# Each task holds its distinct values in memory, at roughly 20 times their compressed size.
_TASK_BYTES = 8 << 20
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return column profiles labeled by ``table_name``, computed in tasks of bounded size."""
    spark = next(iter(tables.values())).sparkSession
    max_cell_count = max(df.count() * len(df.columns) for df in tables.values())
    settings = {
        _SHUFFLE_PARTITIONS_SETTING: max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
            math.ceil(max_cell_count / CELLS_PER_PARTITION),
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
    }
    profiles = {name: profile_columns(df) for name, df in tables.items()}
    with limit_split_size(spark, _TASK_BYTES), using_settings(spark, settings):
        return materialize(union_with_source_label(profiles, "table_name"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts.

    String columns also get a blank count, a distinct count after normalization and a max length.
    The table is scanned once. Counts are pre-aggregated per value before the shuffle, so neither
    skew nor high cardinality overloads a single task.
    """
    fields = df.schema.fields
    stack_args = ", ".join(
        f"{index}, string({field.name})" for index, field in enumerate(fields)
    )
    value_counts = (
        df.selectExpr(f"stack({len(fields)}, {stack_args}) AS (number, value)")
        .groupBy("number", "value")
        .agg(*named(cells="count(*)"))
    )
    normalized_counts = value_counts.groupBy(
        "number", *named(standard=trim_lower("value"))
    ).agg(
        *named(
            cells="sum(cells)", variants="count(value)", longest="max(length(value))"
        )
    )
    count_exprs = {
        "row_count": "sum(cells)",
        "null_rows": "sum(cells) FILTER (WHERE standard IS NULL)",
        "distinct_values": "sum(variants)",
    }
    text_count_exprs = {
        "blank_rows": "sum(cells) FILTER (WHERE standard = '')",
        "distinct_standardized": "count(standard)",
    }
    profile = normalized_counts.groupBy("number").agg(
        *named(**count_exprs, **text_count_exprs, max_length="max(longest)")
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        (
            {
                "number": index,
                "column_name": field.name,
                "is_text": field.dataType == TEXT,
            }
            for index, field in enumerate(fields)
        ),
        "number int, column_name string, is_text boolean",
    )
    return with_columns(
        column_metadata.join(profile, "number", "left"),
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
        **{
            name: f"CASE WHEN is_text THEN coalesce({name}, 0) END"
            for name in text_count_exprs
        },
        max_length="CASE WHEN is_text THEN max_length END",
    ).drop("number", "is_text")
