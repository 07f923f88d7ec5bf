"""Test helpers for building small datasets and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketscope.sources.schemas import TABLE_SCHEMAS, to_ddl

Rows = Iterable[Mapping[str, Any]]


def sample_data_dir(scale: str) -> str:
    """Return the directory of the shared sample tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on 13 April 2026."""
    return datetime(2026, 4, 13, tzinfo=timezone.utc) + timedelta(hours=hours)


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(column_names, row)) for row in rows))
    )


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(to_ddl(TABLE_SCHEMAS[name]), rows))


def write_input_file(data_dir: Path, name: str, rows: Rows) -> None:
    """Add a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(to_ddl(TABLE_SCHEMAS[name]), rows), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(statement))


def _approximate_sort_key(value: Any) -> tuple:
    if value is None or math.isnan(value):
        return str(value), 0.0
    return "", float(f"{value:.7g}")


def _sorted_rows(result: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, so that floating-point error cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in result.schema]

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is None, str(v) if isinstance(v, (list, dict)) else v)
            for v, f in zip(row, is_float)
            if not f
        ]
        return exact_key, [_approximate_sort_key(v) for v, f in zip(row, is_float) if f]

    return sorted(zip(*[column.to_pylist() for column in result.columns]), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _column_types(result: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in result.schema
    ]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with Spark's metrics for each stage of the jobs run in the block."""
    sc = spark.sparkContext
    stages = []
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(job_tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
