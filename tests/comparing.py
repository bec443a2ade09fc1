"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lanecast import definitions


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement on the Parquet tables in `folder`."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(statement))


@cache
def defined_result(folder: str | Path, name: str) -> pa.Table:
    """Run the named query's reference SQL. Safe to cache, as tests never modify written data."""
    return run_sql(folder, definitions.get_query_sql(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point rounding error."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths() == right.value_lengths(), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null() == right.is_null(), f"{name} is null in other rows"
        if pa.types.is_floating(left.type):
            actual_data, expected_data = (
                side.to_numpy(zero_copy_only=False) for side in (left, right)
            )
            np.testing.assert_allclose(
                actual_data, expected_data, rtol=1e-11, atol=1e-9, err_msg=name
            )
        elif (index := pc.index(pc.not_equal(left, right), True).as_py()) >= 0:
            actual_data, expected_data = (
                side.slice(index, 1).to_pylist() for side in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: found {actual_data}, expected {expected_data}"
            )


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = sorted_rows(df, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def read_published_rows(folder: Path, dataset: str) -> list[dict[str, str]]:
    """Read a published dataset's CSV part files in name order, as a non-Spark consumer would."""
    rows = []
    for part in sorted(folder.glob(f"{dataset}/part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_cols, float_cols = {}, {}
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_floating(field.type):
            float_cols[field.name] = column.cast(pa.float32(), safe=False)
        elif not pa.types.is_list(field.type):
            exact_cols[field.name] = column
    keys = pa.table(exact_cols | float_cols)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
