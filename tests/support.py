"""Helpers for building test tables and comparing results."""

import json
import math
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.sources.tables import BATCH_BYTES_SETTING

_LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
    BATCH_BYTES_SETTING: "1",
}


def create_large_input_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-input code paths and uses a time zone with DST.

    Automatic broadcast joins are disabled, and streams read one file per micro-batch.
    """
    session = spark.newSession()
    for key, value in _LARGE_INPUT_CONF.items():
        session.conf.set(key, value)
    return session


def message(
    offset: int, sent: str = "2025-01-01 12:00", partition: int = 0, **fields
) -> dict:
    """Build a message with `fields` serialized as its JSON payload."""
    return {
        "msg_offset": offset,
        "partition_id": partition,
        "topic": "test",
        "msg_ts": datetime.fromisoformat(sent),
        "ts_type": 0,
        "msg_value": json.dumps(fields).encode(),
    }


def create_arrow_table(rows: Sequence, schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence, schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_file(tables_dir: Path, table_name: str, rows: Sequence | pa.Table) -> None:
    """Append one Parquet part file to a table in `tables_dir`."""
    table_path = tables_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(rows, schemas.TABLE_SCHEMAS[table_name])
    )
    pq.write_table(
        table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    )


def write_data_folder(tables_dir: Path, **tables: Sequence | pa.Table) -> str:
    """Write all tables to `tables_dir` and return its path. Omitted tables are written empty."""
    for name in schemas.TABLE_SCHEMAS:
        add_file(tables_dir, name, tables.get(name, []))
    return str(tables_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, tables_dir: Path | str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in `tables_dir` and any extra named Arrow tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def sorted_rows(rows: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=lambda row: tuple(map(_sort_key, row)))


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)
