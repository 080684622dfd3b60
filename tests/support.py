"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plugmart import schemas


def create_dataframe(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def evaluate(
    spark: SparkSession, column_fn, values: list, value_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_dataframe(
        spark, f"place int, value {value_type}", enumerate(values)
    )
    return [
        result
        for _, result in sorted(
            collect_rows(input_df.select("place", column_fn(input_df.value)))
        )
    ]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates; floats are compared with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_rows(df, _arrow_to_tuples(expected))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time, so tests can detect rewrites."""
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession):
    """Capture the physical plan of every DataFrame written or collected within the block."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df_or_writer, *args, **kwargs):
            df = (
                df_or_writer._df
                if isinstance(df_or_writer, DataFrameWriter)
                else df_or_writer
            )
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "insertInto"),
        (type(spark.range(0)), "collect"),
    ]
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), pytest.MonkeyPatch.context() as patch:
        for owner, name in actions:
            patch.setattr(owner, name, with_plan_capture(getattr(owner, name)))
        yield plans


def rows_scanned(df: DataFrame) -> int:
    """Run the query and return the number of rows its Parquet scans output after data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily set Spark session configs. They are unset on exit; previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(owner, name: str, call: int = 1):
    """Inject a crash just before the given call (1-based) of a function and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, crash_on_nth_call)
        yield


def make_registrations(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame of raw registrations from the given fields, defaulting to a unique ``sid`` per record."""
    default_metadata = {
        "id": "0",
        "position": "0",
        "created_at": "1600000000",
        "updated_at": "1600000000",
    }
    rows = [
        {"sid": f"s{index}", **default_metadata, **record}
        for index, record in enumerate(records)
    ]
    return create_dataframe(spark, schemas.REGISTRATIONS, rows)


def make_change(
    change_id: int,
    load_date: str,
    changed_at: str,
    op: str,
    vehicle_id: str | None,
    **fields,
) -> dict:
    time_fields = {
        "load_date": date.fromisoformat(load_date),
        "changed_at": datetime.fromisoformat(changed_at),
    }
    return {
        "change_id": change_id,
        **time_fields,
        "op": op,
        "dol_vehicle_id": vehicle_id,
        "sid": f"c{change_id}",
        **fields,
    }


def changes(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_dataframe(spark, schemas.CHANGES, rows)
