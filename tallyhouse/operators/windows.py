"""Window helpers for ordered series. Frames are row-based, so gaps between dates are ignored."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_ratio


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the previous row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def changes(columns: Iterable[str], window: WindowSpec) -> dict[str, Column]:
    """Build ``new_<column>`` deltas from the previous row, null if either value is missing."""
    return {f"new_{name}": F.col(name) - F.lag(name).over(window) for name in columns}


def with_moving_averages(
    df: DataFrame, averages: Mapping[str, str], window: WindowSpec, window_size: int
) -> DataFrame:
    """Add a moving average for each ``{output column: input column}`` in ``averages``.

    Each covers the last ``window_size`` rows, ignores nulls and is rounded to two decimal places.
    """
    frame = window.rowsBetween(1 - window_size, Window.currentRow)
    # Spark evaluates a window expression once per reference, so project the aggregates first.
    aggregates = {
        name: F.struct(
            F.sum(column).over(frame).alias("sum"),
            F.count(column).over(frame).alias("n"),
        )
        for name, column in averages.items()
    }
    means = {
        name: safe_ratio(f"{name}.sum", f"{name}.n", places=2) for name in averages
    }
    return df.withColumns(aggregates).withColumns(means)


def with_run_id(
    df: DataFrame, output_col: str, value_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add ``output_col``, a 1-based ID for each run of consecutive rows with equal ``value_cols``.

    The comparison is null-safe. Values that reappear later start a new run.
    """
    current = F.struct(*value_cols)
    flagged = df.withColumn(
        output_col, ~current.eqNullSafe(F.lag(current).over(window))
    )
    return flagged.withColumn(
        output_col, F.count_if(output_col).over(cumulative_window(window))
    )
