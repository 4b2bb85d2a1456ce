"""Helpers for building small test inputs and comparing results as multisets of rows."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import tripflow
from tripflow.schema import STAGED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources.dataset import SCHEMAS

HEADER = ",".join(TRIP_COLUMNS)
SQL_FILES = {
    path.stem: path
    for path in sorted(Path(tripflow.__file__).parent.glob("*/sql/*.sql"))
}


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def trip(
    ride_id: str | None = "r",
    start: str | None = "2021-03-01 08:00",
    seconds: float | None = 600,
    **fields,
):
    """Build a trip record as a dict. Fields other than the ride ID and timestamps default to null."""
    started_at = start and at(start)
    ended_at = (
        None
        if start is None or seconds is None
        else started_at + timedelta(seconds=seconds)
    )
    return {
        **dict.fromkeys(TRIP_COLUMNS),
        "ride_id": ride_id,
        "started_at": started_at,
        "ended_at": ended_at,
        **fields,
    }


def ride(
    origin: str | None,
    destination: str | None,
    start: str = "2021-03-01 08:00",
    seconds: float = 600,
    **fields,
):
    return trip(
        "r",
        start,
        seconds,
        start_station_name=origin,
        end_station_name=destination,
        **fields,
    )


def trip_table(trips: Sequence[dict], staged: bool = False) -> pa.Table:
    return pa.Table.from_pylist(
        list(trips), to_arrow_schema(STAGED_SCHEMA if staged else TRIP_SCHEMA)
    )


def create_trips_df(spark: SparkSession, trips: Sequence[dict]) -> DataFrame:
    staged = bool(trips) and "load_month" in trips[0]
    return spark.createDataFrame(trip_table(trips, staged))


def build_zip(
    members: Mapping[str, str | bytes] | Sequence[tuple[str, str]],
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(name, content)
    return buffer.getvalue()


def csv_text(*records: str) -> str:
    return "\n".join([HEADER, *records]) + "\n"


def create_files_df(spark: SparkSession, files: Mapping[str, str | bytes]) -> DataFrame:
    contents = list(files.values())
    return spark.createDataFrame(
        pa.table(
            {
                "file_name": list(files),
                "modified_at": [at("2021-01-01")] * len(files),
                "content": contents,
            }
        )
    )


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the session time zone."""
    return [dict(zip(df.columns, row)) for row in _to_tuples(df.toArrow())]


def rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run SQL in DuckDB against a dataset folder, with the time zone set to UTC."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            if Path(f"{folder}/{table_name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual_df: DataFrame,
    expected: pa.Table | Iterable[tuple | dict],
    ordered: bool = False,
) -> None:
    """Assert rows match, with a 1e-9 float tolerance. For an Arrow table, also compare column names and types."""
    actual_table = actual_df.toArrow()
    if isinstance(expected, pa.Table):
        assert [(field.name, _type_name(field)) for field in actual_table.schema] == [
            (field.name, _type_name(field)) for field in expected.schema
        ]
        expected_rows = _to_tuples(expected)
    else:
        expected_rows = [
            (
                tuple(row[name] for name in actual_df.columns)
                if isinstance(row, dict)
                else row
            )
            for row in expected
        ]
    actual_rows = _to_tuples(actual_table)
    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=_sort_key), sorted(
            expected_rows, key=_sort_key
        )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_equal(*pair)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(spark: SparkSession, job_name: str, data_dir: str) -> None:
    """Assert a job matches the SQL file of the same name, including row order if it has a top-level ORDER BY."""
    job = getattr(
        import_module(f"tripflow.{SQL_FILES[job_name].parent.parent.name}.jobs"),
        job_name,
    )
    sql = SQL_FILES[job_name].read_text()
    is_ordered = any(line.startswith("ORDER BY") for line in sql.splitlines())
    assert_same_rows(job(spark, data_dir), run_sql(sql, data_dir), is_ordered)


def _type_name(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _to_tuples(table: pa.Table) -> list[tuple]:
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> list:
    def value_key(value):
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
        return 2, value

    return [
        *map(value_key, row),
        *((0, 0) if value_key(value)[0] < 2 else (1, value) for value in row),
    ]


def _rows_equal(one: tuple, other: tuple) -> bool:
    return one == other or (
        len(one) == len(other) and all(map(_values_equal, one, other))
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
