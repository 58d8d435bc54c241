"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schema import INPUT_TABLES, MEASURES
from tallyhouse.sources import files
from tallyhouse.sources.scratch import create_scratch_dir, scratch_scope

FIRST_DAY = date(2024, 12, 28)


def day(offset: int) -> date:
    """Return ``FIRST_DAY`` plus ``offset`` days. Dates span a year boundary; day 1 is a Sunday."""
    return FIRST_DAY + timedelta(days=offset)


def make_snapshot(
    day_offset: int | None, country: str | None, **columns: object
) -> dict:
    """Build a raw snapshot row for the given day. Omitted measures are null."""
    return {
        "snapshot_date": None if day_offset is None else day(day_offset),
        "country": country,
        **columns,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema of the input table ``table_name``."""
    records = [
        {
            key: Decimal(str(value)) if key in MEASURES else value
            for key, value in non_null_items
        }
        for non_null_items in (
            [item for item in row.items() if item[1] is not None] for row in rows
        )
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the declared schema of the input table ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_history_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a ``raw_snapshots`` DataFrame from ``make_snapshot`` rows."""
    return make_input_df(spark, "raw_snapshots", rows)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def list_data_files(table_path: str) -> set[Path]:
    """List the Parquet files of a date-partitioned table. Each write produces new file names."""
    return set(Path(table_path).glob("*/*.parquet"))


def rewritten_days(files_before: set[Path], table_path: str) -> set[date]:
    """Return the partition dates whose files changed since an earlier ``list_data_files`` call."""
    changed_files = files_before ^ list_data_files(table_path)
    return {
        date.fromisoformat(path.parent.name.partition("=")[2]) for path in changed_files
    }


def list_scratch_entries(spark: SparkSession) -> set[str]:
    """List the entry names in the session's scratch directory."""
    with scratch_scope():
        root = create_scratch_dir(spark, "probe").rpartition("/")[0]
    return set(files.list_directory(spark, root))


@contextmanager
def recording_reads(table_type: type) -> Iterator[set[str]]:
    """Record the partition values of all files listed by ``table_type.read`` in this context."""
    partition_values = set()
    original_read = table_type.read

    def read_spy(table, *args):
        df = original_read(table, *args)
        for path in df.inputFiles():
            partition_values.add(
                path.partition(table.path)[2].split("/")[1].partition("=")[2]
            )
        return df

    with patch.object(table_type, "read", read_spy):
        yield partition_values


@contextmanager
def recording_plans() -> Iterator[list[str]]:
    """Record the formatted plan of every ``collect`` and Parquet write in this context."""
    plans = []
    original_collect = ClassicDataFrame.collect
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        # Get the plan from the JVM: jobs run in multiple threads, which cannot each capture stdout.
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))

    def collect_spy(df):
        record_plan(df)
        return original_collect(df)

    def write_spy(writer, *args, **kwargs):
        record_plan(writer._df)
        return original_write(writer, *args, **kwargs)

    with (
        patch.object(ClassicDataFrame, "collect", collect_spy),
        patch.object(DataFrameWriter, "parquet", write_spy),
    ):
        yield plans


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the input tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    normalized_rows = (tuple(map(_normalize_value, row)) for row in rows)
    return sorted(
        normalized_rows, key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in sorted order (nulls last), with decimals as floats and timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing a small tolerance for floats only."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
        return left == right

    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df, rows)
