"""Helper to avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, without downstream filters re-evaluating ``expr``.

    Predicate pushdown inlines a projected expression into the filter, so a JSON payload would be
    parsed once per condition. The ``explode`` acts as a pushdown barrier for this column.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
