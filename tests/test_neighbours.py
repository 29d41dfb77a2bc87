import random
from datetime import datetime, timedelta

import pytest

from emberline.analytics import neighbours
from emberline.queries.analytics_sql import NEARBY_INCIDENTS
from emberline.queries.dataset import Dataset
from emberline.schema import RAW_TYPES
from emberline.sources.scratch import materialize
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, create_df


def generate_hotspot_calls(num_calls: int, extent_degrees: float) -> list[dict]:
    """Generate calls within one small area and one hour, with 10% at identical coordinates."""
    rng = random.Random(num_calls)

    def make_call(number: int) -> dict:
        lon_offset, lat_offset = (
            rng.uniform(0, extent_degrees) * bool(number % 10) for _ in range(2)
        )
        return {
            "incidentnumber": str(number),
            "exposurenumber": 0,
            "alarmdttm": datetime(2025, 3, 9, 2)
            + timedelta(seconds=20 * rng.randrange(180)),
            "point": f"POINT ({10 + lon_offset:.6f} {40 + lat_offset:.6f})",
        }

    return list(map(make_call, range(num_calls)))


@pytest.mark.parametrize("crowd_size", [1, 32])
def test_nearby_incidents_match_all_pairs_sql_in_dense_hotspot(
    spark, tmp_path, crowd_size
):
    write_tables(tmp_path, {"incident_store": generate_hotspot_calls(1200, 0.0022)})
    result = neighbours.find_nearby_incidents(
        Dataset(spark, tmp_path).store(), crowd_size=crowd_size
    )
    assert_matches_sql(result, NEARBY_INCIDENTS, tmp_path)


def test_materialized_rows_scale_linearly_with_call_count(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    row_counts = []
    for num_calls in (2000, 4000):
        neighbours.find_nearby_incidents(
            create_df(spark, RAW_TYPES, generate_hotspot_calls(num_calls, 0.004))
        )
        row_counts.append(
            sum(materialized_dfs.pop().count() for _ in range(len(materialized_dfs)))
        )
    assert row_counts[1] < 2.2 * row_counts[0]
