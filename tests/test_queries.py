"""Check each query against reference SQL, a brute-force version or invariants on three datasets."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberline.queries import get_query_catalogue
from tests import brute_force, laws
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_checks_concurrently,
    get_test_data_dir,
)

QUERIES = get_query_catalogue()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def check_query(spark, name: str, data_dir: Path) -> None:
    result = QUERIES[name](spark, str(data_dir))
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if sql := get_reference_sql(name):
        assert_matches_sql(result, sql, data_dir)
        return
    store = pq.read_table(data_dir / "incident_store.parquet")
    changes = pq.read_table(data_dir / "incident_changes.parquet")
    if hasattr(brute_force, name):
        assert_same_rows(result, getattr(brute_force, name)(store.to_pylist()))
    else:
        getattr(laws, name)(
            result.toArrow().to_pandas(), store.to_pandas(), changes.to_pandas()
        )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dirs = {
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).build()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def check(name: str, data: str) -> None:
        check_query(spark, name, data_dirs.get(data) or get_test_data_dir() / "sf0.01")

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, data):
    outcomes[name, data].result()
