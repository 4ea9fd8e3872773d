"""Helpers for comparing results."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from retailflow.runtime import get_shared_folder

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(export_dir):
    """Return a DuckDB connection with a view for each table in an export."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def run_sql(statement, export_dir):
    with connect_duckdb(export_dir) as connection:
        return connection.sql(statement).fetchall()


def bag(df, *columns):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_matches_sql(df, statement, export_dir):
    with connect_duckdb(export_dir) as connection:
        relation = connection.sql(statement)
        dtypes = [str(dtype).lower() for dtype in relation.types]
        columns = list(
            zip(relation.columns, [SPARK_TYPES.get(dtype, dtype) for dtype in dtypes])
        )
        expected = relation.fetchall()
    assert df.dtypes == columns
    last_line = statement.rpartition("\n")[2]
    ordered = "ORDER BY" in last_line and "(" not in last_line
    assert_same_rows([tuple(row) for row in df.collect()], expected, ordered)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match, comparing floats with a tolerance and all other values exactly."""

    def mask_floats(row):
        return tuple(None if isinstance(value, float) else value for value in row)

    def sort_key(row):
        return [(value is not None, value) for value in mask_floats(row)]

    got = Counter(map(mask_floats, actual))
    wanted = Counter(map(mask_floats, expected))
    assert (list(got - wanted)[:5], list(wanted - got)[:5]) == (
        [],
        [],
    ), "(surplus, missing)"
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(map(_close, row, expected_row)), (
            row,
            expected_row,
        )


def _close(value, other):
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other


def format_rows(df, *columns):
    """Return the rows of a DataFrame as sorted strings, for readable assertions."""
    return sorted(" ".join(map(str, row)) for row in bag(df, *columns).elements())


def get_physical_plan(df):
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def simulate_executor_loss(spark):
    """Drop the local session's shuffle outputs and cached blocks to simulate executor loss."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def list_checkpoints(spark):
    """Return the session's checkpoint directories that have not been cleaned up yet."""
    get_shared_folder(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )
