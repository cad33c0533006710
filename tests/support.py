"""Helpers for building small tables and for comparing results with SQL."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgestar.sources.schemas import SCHEMAS
from lodgestar.specifications import load_specification

# Disable auto-broadcast to exercise the large-table plans, and use a time zone with a DST gap at midnight.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Havana",
}
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_sources(
    source_dir: Path, tables: Mapping[str, Sequence[Mapping[str, Any]]]
) -> str:
    """Write Parquet source tables and return their directory. Omitted tables are empty; omitted fields are null."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)


def read_rows(source_dir: str, table: str) -> list[dict[str, Any]]:
    """Read a source table as a list of dicts without using Spark."""
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def connect_duckdb(source_dir: str) -> Any:
    """Open an in-memory DuckDB connection with one view per source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
        )
    return connection


def run_sql_spec(source_dir: str, package: str, name: str) -> list[tuple]:
    """Run one of the library's SQL specifications in DuckDB and return its rows."""
    return (
        connect_duckdb(source_dir)
        .sql(load_specification(f"lodgestar.{package}", name))
        .fetchall()
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, including row order if it ends with ORDER BY."""
    expected = connect_duckdb(source_dir).sql(sql)
    duckdb_types = [str(column_type).lower() for column_type in expected.types]
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    ordered = sql.splitlines()[-2].startswith("ORDER BY")
    assert_same_rows([tuple(row) for row in df.collect()], expected.fetchall(), ordered)


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _row_sort_key(row: tuple) -> list:
    """Return a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        [repr(cell) for cell in exact_values],
        [f"{value:.6e}" for value in row if isinstance(value, float)],
    ]
