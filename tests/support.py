"""Helpers for comparing Spark results with DuckDB and building small test inputs."""

import itertools
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.operators.sizing import HOT_KEY_ROWS_SETTING
from tillcast.sources.schemas import TABLE_SCHEMAS
from tillcast.sources.tables import VersionLog
from tillcast.sqlspec import get_job_sql, with_shared_ctes

# Force large-data query plans on small inputs: disable automatic broadcast joins and lower the hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "25",
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB over the Parquet inputs in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def run_query(folder: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the shared CTEs and return a pandas DataFrame."""
    return run_sql(folder, with_shared_ctes(sql)).to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order can differ. Null and NaN are distinct.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_matches_sql(result_df: DataFrame, folder: str, job_name: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(folder, get_job_sql(job_name)))


def rows(frame: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_arrow_table(name: str, records: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def make_input_df(
    spark: SparkSession, name: str, records: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame for input table ``name`` from tuples in schema column order."""
    return spark.createDataFrame(make_arrow_table(name, records))


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table as Parquet, using an empty table for any that is not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_isolated_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext whose configuration does not affect other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def rmse(forecast, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(forecast) - np.asarray(actual)) ** 2)))


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_publish(name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` versions of the table or model ``name`` to be published, then fail the job before the next."""
    original_publish = VersionLog.publish
    publish_counter = itertools.count()

    def publish_or_fail(version_log: VersionLog, record: dict) -> None:
        if (
            version_log.root.path.endswith(f"/{name}")
            and next(publish_counter) >= after
        ):
            raise Stopped("Stopped")
        original_publish(version_log, record)

    with mock.patch.object(VersionLog, "publish", publish_or_fail), pytest.raises(
        Exception, match="Stopped"
    ):
        yield
