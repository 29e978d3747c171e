"""Helpers for comparing results."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tonearm.plans.definitions import load_sql_definition


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition against the tables in `data_dir` and return its rows."""
    return run_sql(data_dir, load_sql_definition(name))


def table(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table."""
    return run_sql(data_dir, f"SELECT * FROM {name}")


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row."""
    return [{column: row[column] for column in columns} for row in rows]


def group_rows(rows: Iterable[dict], *columns: str) -> dict:
    """Group rows by the given columns. Keys are single values for one column and tuples for several."""
    groups = {}
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups.setdefault(key if len(key) > 1 else key[0], []).append(row)
    return groups


def stop(*_) -> None:
    """Raise InterruptedError to simulate a job failure at the patched step."""
    raise InterruptedError


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Floats are compared to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_hashable,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected, as {extra[:2]}\n{len(missing)} missing, as {missing[:2]}"
        )
