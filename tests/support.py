"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from emberline.functions.text import to_ddl
from emberline.sources.files import Location
from emberline.sources.scratch import create_local_df


def get_test_data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


def create_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the given schema. Columns missing from a row are null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def record(incident_number: str | None, incident_date: date | None, **fields) -> dict:
    """Build a raw row that qualifies for the fact table if it has an incident date."""
    dimensions = {
        "incidentdate": incident_date,
        "supervisordistrict": "3",
        "battalion": "B01",
    }
    return {
        "incidentnumber": incident_number,
        "exposurenumber": 0,
        **dimensions,
        **fields,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def get_non_float_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=lambda row: repr(get_non_float_key(row)))


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a rounding tolerance for floats only."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{table}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Crashes:
    """Test double for `Location.create_text` that injects failures under selected directories."""

    def __init__(self):
        self._publish = Location.create_text
        self._crashed_in: dict[str, set[str]] = {}

    def create_text(self, file: Location, text: str) -> None:
        parent = file.path.rpartition("/")[0]
        for root_dir, crashed_dirs in list(self._crashed_in.items()):
            if parent.startswith(root_dir) and parent not in crashed_dirs:
                crashed_dirs.add(parent)
                raise RuntimeError("made-up crash")
        self._publish(file, text)

    def outlast(self, job: Callable[[], object], root_dir: object) -> int:
        """Run a job, crashing it once before it commits to each table or journal under `root_dir`.

        The job is retried until it completes. Returns the number of injected crashes.
        """
        self._crashed_in[f"{root_dir}/"] = set()
        while True:
            try:
                job()
                return len(self._crashed_in.pop(f"{root_dir}/"))
            except Exception as error:
                if "made-up crash" not in str(error):
                    raise


def run_checks_concurrently(
    request, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Run `check` in a thread pool for each selected test that uses the calling module fixture.

    A single small Spark job leaves most cores idle. Yields futures keyed by the test parameters.
    """
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        tuple(params.values()): pool.submit(check, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)
