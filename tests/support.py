"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compsmith.queries.statements import statement
from compsmith.sources.lake import Lake

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def march(day):
    return date(2026, 3, day)


def utc_timestamp(day, **offset):
    """Return midnight UTC on the given date, plus an offset such as ``hours=3``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(**offset)


def make_cell(**changes):
    """Build a valid EV/EBITDA bracket cell with the given field overrides."""
    ingestion_date = changes.get("ingestion_date", march(1))
    return {
        "valuation_id": 1,
        "sub_vertical": "saas",
        "ev_bracket": "under_5m_ev",
        "metric_type": "ev_ebitda",
        "p25": 4.0,
        "median_multiple": 5.0,
        "p75": 6.0,
        "deal_count": 10,
        "source_year": None,
        "source_file": "ma_multiples",
        "ingestion_date": ingestion_date,
        "staged_at": utc_timestamp(ingestion_date, hours=6),
    } | changes


def make_yearly_cell(year, median, **changes):
    """Build a valid yearly cell with all three quartiles set to ``median``."""
    quartiles = dict.fromkeys(("p25", "median_multiple", "p75"), float(median))
    yearly_fields = {
        "ev_bracket": None,
        "source_year": year,
        "source_file": "ma_multiples_by_year",
    }
    return make_cell(**(yearly_fields | quartiles | changes))


def to_arrow(columns, rows):
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    """Create a DataFrame with the table's schema from dictionaries; missing fields are null."""
    return spark.createDataFrame(to_arrow(table.columns, rows))


def export_tables(data_dir, rows_by_table):
    """Write each table to ``<name>.parquet``. Non-empty tables omit columns absent from every row."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        present_columns = set().union(*rows) if rows else table.columns
        columns = {
            name: dtype
            for name, dtype in table.columns.items()
            if name in present_columns
        }
        pq.write_table(
            to_arrow(columns, rows), Path(data_dir) / f"{table.name}.parquet"
        )
    return str(data_dir)


def records(df):
    """Collect a DataFrame as a list of dictionaries, preserving row order."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns of a DataFrame as sorted tuples, nulls first."""
    row_tuples = (tuple(row.values()) for row in records(df.select(*columns)))
    return sorted(row_tuples, key=_nulls_first_key)


def database(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql_statement(connection, name):
    """Run the named SQL statement and return the result as an Arrow table."""
    return connection.sql(statement(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that DataFrames or Arrow tables match, ignoring row order and floating-point noise."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalized_type(column) for column in actual] == [
        _normalized_type(column) for column in expected
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedStorageError(RuntimeError):
    """A storage failure injected by a test."""


@contextmanager
def outage(table, after=0):
    """Simulate an outage in which writes to ``table`` fail once ``after`` of them have succeeded."""
    write_counter = count()

    def inject_failure(write):
        def wrapper(lake, target_table, df, **options):
            if target_table.name == table.name and next(write_counter) >= after:
                raise SimulatedStorageError(f"Cannot write {table.name}.")
            return write(lake, target_table, df, **options)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("replace", "replace_partitions", "append"):
            patch.setattr(Lake, method, inject_failure(getattr(Lake, method)))
        yield


def _normalized_type(column):
    return "timestamp" if pa.types.is_timestamp(column.type) else str(column.type)


def _sorted_rows(table):
    def rounded_sort_key(row):
        return _nulls_first_key(
            round(value, 7) if isinstance(value, float) else value for value in row
        )

    return sorted(zip(*table.to_pydict().values(), strict=True), key=rounded_sort_key)


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
