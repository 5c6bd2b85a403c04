"""Helpers for building small test inputs and comparing results."""

import collections
import datetime
import itertools
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UTC = datetime.timezone.utc


def utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema: str, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def _to_comparable(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_to_comparable(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as tuples with UTC timestamps, sorted with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        rows, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )


def _sort_key(value):
    return repr(value) if isinstance(value, tuple) else value


def query_archive(archive_dir, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the archive's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def query_archive_rows(archive_dir, sql: str) -> list[tuple]:
    return _to_tuples(query_archive(archive_dir, sql))


def assert_equals_sql(df, archive_dir, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL query, including duplicates."""
    actual = df.toArrow()
    expected = query_archive(archive_dir, sql)
    assert actual.column_names == expected.column_names
    actual_counts = collections.Counter(_to_tuples(actual))
    expected_counts = collections.Counter(_to_tuples(expected))
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def get_physical_plan(df) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_schemas(df) -> list[str]:
    """Return the schema of each shuffle in the plan. Call this before running an action on ``df``."""

    def iter_shuffle_schemas(node):
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString()
        for index in range(node.children().size()):
            yield from iter_shuffle_schemas(node.children().apply(index))

    return list(
        iter_shuffle_schemas(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@contextmanager
def recorded_plans():
    """Record the physical plan of every DataFrame written as Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_archive_files(archive_dir, table: str) -> dict[str, str]:
    """Reconstruct file contents from one of the archive's line tables, keyed by file name."""
    query = f"SELECT file_name, string_agg(raw_line || chr(10), '' ORDER BY line_no) FROM {table}"
    return dict(
        query_archive_rows(
            archive_dir, f"{query} GROUP BY file_name ORDER BY file_name"
        )
    )


def write_files(output_dir: Path, files: dict[str, str], names=None) -> str:
    """Write all files, or only those in ``names``, to ``output_dir`` as plain text."""
    output_dir.mkdir(exist_ok=True)
    for name in files if names is None else names:
        (output_dir / name).write_bytes(files[name].encode())
    return str(output_dir)


@contextmanager
def crashing(owner, method: str, after: bool, on_call: int = 1):
    """Inject a failure just before or after a call to ``method`` and assert the block raises it."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != on_call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("staged crash")

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="staged crash"):
            yield


def build_command(name: str, **options) -> list[str]:
    """Build the CLI arguments for a subcommand with the given options."""
    return [
        name,
        *(f"--{option.replace('_', '-')}={value}" for option, value in options.items()),
    ]
