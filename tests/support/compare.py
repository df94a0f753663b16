"""Compares Spark results with the SQL definitions, run by DuckDB on the same files."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from stockloom import definitions
from stockloom.sources.schemas import STAGING_TABLES
from stockloom.sources.staging import staging_path
from tests.support.frames import sort_rows, collect_sorted

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class DuckDBReference:
    """DuckDB views over a staging area, with each SQL definition materialized on first use."""

    def __init__(self, staging_dir: str, through_batch: int | None = None) -> None:
        batch_filter = (
            "true" if through_batch is None else f"batch_no <= {through_batch}"
        )
        self.database = duckdb.connect()
        for table in STAGING_TABLES:
            path = Path(staging_path(staging_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            self.database.read_parquet(str(files)).filter(batch_filter).create_view(
                table.name
            )

    def query(self, sql: str) -> duckdb.DuckDBPyRelation:
        for name in definitions.resolve_dependencies(sql):
            statement = definitions.statements()[name]
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {name} AS {statement}")
        return self.database.sql(sql)

    def of(self, name: str) -> duckdb.DuckDBPyRelation:
        return self.query(f"SELECT * FROM {name}")


class CollectedResult:
    """The schema and sorted rows collected from a Spark DataFrame."""

    def __init__(self, df: DataFrame) -> None:
        self.columns = df.dtypes
        self.rows = collect_sorted(df)

    def assert_equals(self, expected: duckdb.DuckDBPyRelation) -> None:
        """Assert that schema and rows match: doubles within 1e-9, other values exactly."""
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert self.columns == list(zip(expected.columns, types, strict=True))
        assert_rows_close(self.rows, sort_rows(expected.fetchall()))


def assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual) == len(expected)
