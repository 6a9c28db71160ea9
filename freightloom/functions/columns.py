"""Convert named SQL expressions to DataFrame columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection; expressions see a replaced column's old value."""
    columns = {name: expr(sql) for name, sql in expressions.items()}
    return df.withColumns(columns) if columns else df
