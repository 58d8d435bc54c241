"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst pushes filters below a projection by inlining the projected expressions, which would
    re-parse a string for every field the filter references. Wrapping the expression in a
    single-element ``explode`` prevents this, because the generator blocks predicate pushdown.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))
