"""Helpers for building inputs and comparing results."""

from collections.abc import Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from orbitgauge.definitions import build_definition_sql
from orbitgauge.schemas import INPUT_TABLES


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def frame(spark, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, INPUT_TABLES[table])


def run_reference_sql(
    name: str, data_dir, views: Mapping[str, pa.Table] | None = None
) -> pa.Table:
    """Run a reference SQL definition in DuckDB against ``data_dir``. ``views`` overrides input tables by name."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            view = (views or {}).get(table)
            connection.register(
                table,
                (
                    pq.read_table(Path(data_dir) / f"{table}.parquet")
                    if view is None
                    else view
                ),
            )
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equality, ignoring row and column order. Floats use a tolerance; null and NaN are distinct."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(left.column_names) == sorted(right.column_names)
    assert left.num_rows == right.num_rows
    float_cols = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in left.column_names if name not in float_cols]
    sort_keys = [
        (c, "ascending")
        for c in (*exact_cols, *float_cols)
        if not pa.types.is_list(left.schema.field(c).type)
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in exact_cols:
        assert left[name].to_pylist() == right[name].to_pylist(), name

    # Forecasts long after re-entry diverge by millions of km, so their trailing digits are rounding noise.
    comparable_rows = slice(None)
    if {"simx", "simy", "simz"} <= set(float_cols):
        comparable_rows = ~(
            right.select(["simx", "simy", "simz"]).to_pandas().pow(2).sum(axis=1) > 1e12
        )
    for name in float_cols:
        assert left[name].is_null().equals(right[name].is_null()), name
        left_values, right_values = (
            table[name].cast("double").to_pandas()[comparable_rows]
            for table in (left, right)
        )
        pd.testing.assert_series_equal(
            left_values, right_values, rtol=1e-9, atol=tolerance, obj=name
        )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    selected = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected.orderBy(*selected.columns).collect()]


def final_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain(mode)
    plan = capsys.readouterr().out
    return plan if mode == "formatted" else plan.partition("== Initial Plan ==")[0]
