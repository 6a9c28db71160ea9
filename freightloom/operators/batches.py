"""Split a log into consecutive batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def batch_number(df: DataFrame, order_column: str, num_batches: int) -> Column:
    """Return each row's zero-based batch number, using approximate quantiles of ``order_column``.

    Rows with the same ``order_column`` value share a batch, so some batches may be empty.
    """
    if num_batches == 1:
        return lit(0)
    fractions = ", ".join(str(i / num_batches) for i in range(1, num_batches))
    quantiles = f"CAST(percentile_approx({order_column}, array({fractions}), 100) AS ARRAY<STRING>)"
    boundaries = df.selectExpr(quantiles).first()[0] or []
    column_type = df.schema[order_column].dataType.simpleString()
    indicators = (
        f"int({order_column} > CAST('{boundary}' AS {column_type}))"
        for boundary in boundaries
    )
    return expr(" + ".join(["0", *indicators]))
