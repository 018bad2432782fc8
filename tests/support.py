"""Helpers for building small test sources and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.learning.candidates import DEPTHWISE
from trackside.sources.schemas import TABLE_SCHEMAS

# A single cheap candidate, for testing the logic around a hyperparameter search.
TINY_SEARCH = (
    DEPTHWISE.narrowed(1, n_rounds=(5,), learning_rate=(0.3,), tree_size=(2,)),
)


def sample_source(scale_factor: str = "sf0.001") -> str:
    """Return the directory of sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows as a Parquet file with the named table's schema. Omitted columns are null."""
    rows = list(rows)
    assert all(set(row) <= set(TABLE_SCHEMAS[table].names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the tables to a source directory and return its path. Omitted tables are empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name in TABLE_SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def make_records(columns: str, rows: Iterable[Sequence]) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, source: str) -> None:
    """Assert that the result has the columns and rows DuckDB returns for the SQL on the source."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{source}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def _normalize_row(row: Sequence) -> tuple:
    """Convert DuckDB's timezone-aware timestamps to naive local time, as Spark returns them."""
    return tuple(
        v.astimezone().replace(tzinfo=None) if getattr(v, "tzinfo", 0) else v
        for v in row
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
