"""Invariants that the approximate and machine learning queries must satisfy for any input.

Each check takes the query result and the input tables as pandas DataFrames.
"""

import itertools
import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from tests.brute_force import position

KEY = ["incidentnumber", "exposurenumber"]
TEST_FROM = datetime(2025, 1, 1)

# Minimum number of training rows required to check a model's accuracy.
ENOUGH_ROWS = 2000


def _get_primary_incidents(records: pd.DataFrame, *required: str) -> pd.DataFrame:
    return records[records.exposurenumber == 0].dropna(subset=list(required))


def _get_valid_responses(records: pd.DataFrame, *required: str) -> pd.DataFrame:
    rows = _get_primary_incidents(records, "alarmdttm", "arrivaldttm", *required)
    rows = rows.assign(
        seconds=(rows.arrivaldttm - rows.alarmdttm) // timedelta(seconds=1)
    )
    return rows[rows.seconds >= 0]


def _with_position(rows: pd.DataFrame) -> pd.DataFrame:
    positions = [position({"point": point}) for point in rows.point]
    return rows.assign(position=positions).dropna(subset="position")


def _join_on_incident(rows: pd.DataFrame, result: pd.DataFrame) -> pd.DataFrame:
    return rows.merge(result, on="incidentnumber", how="outer", validate="1:1")


def _get_record_keys(rows: pd.DataFrame) -> list[tuple]:
    return list(zip(rows.incidentnumber, rows.exposurenumber))


def approx_distinct_rollup(result, records, changes):
    rows = records.dropna(subset=["incidentdate", "supervisordistrict", "address"])
    groups = {}
    for district, day, address in zip(
        rows.supervisordistrict, rows.incidentdate, rows.address
    ):
        for group in ((district, day.year), (district, 0), (None, day.year), (None, 0)):
            groups.setdefault(group, []).append(address)
    assert len(result) == len(groups)
    for row in result.fillna({"year": 0}).itertuples():
        addresses = groups[row.district_name, row.year]
        assert row.records == len(addresses)
        assert abs(row.addresses - len(set(addresses))) <= max(
            2, 0.05 * len(set(addresses))
        )


def approx_response_quantiles(result, records, changes):
    rows = _get_valid_responses(records, "stationarea")
    assert len(result) == rows.stationarea.nunique() + (len(rows) > 0)
    for row in result.itertuples():
        seconds = rows.seconds[
            (rows.stationarea == row.stationarea) | (row.stationarea is None)
        ]
        assert row.incidents == len(seconds)
        tolerance = 0.005 * len(seconds) + 1
        estimates = {0.5: row.p50_seconds, 0.9: row.p90_seconds, 0.99: row.p99_seconds}
        for quantile, value in estimates.items():
            min_rank = (seconds < value).sum() + 1
            max_rank = (seconds <= value).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(seconds) <= max_rank + tolerance
            )


def approx_frequent_values(result, records, changes):
    for column in ("address", "point", "box", "stationarea", "zipcode"):
        counts = records[column].value_counts()
        reported = result[result.column_name == column]
        total = counts.sum()
        assert set(counts[counts >= 0.01 * total].index) <= set(reported.frequent_value)
        for row in reported.itertuples():
            assert counts[row.frequent_value] >= 0.005 * total
            assert abs(row.estimated_rows - counts[row.frequent_value]) <= 0.005 * total
            assert row.total_rows == total


def approx_known_key_screen(result, records, changes):
    delivery_counts = changes.groupby(KEY).change_id.nunique().to_dict()
    assert sorted(zip(_get_record_keys(result), result.deliveries)) == sorted(
        delivery_counts.items()
    )
    positive_keys = set(_get_record_keys(result[result.maybe_stored]))
    stored_keys = set(_get_record_keys(records))
    assert stored_keys & set(delivery_counts) <= positive_keys
    assert (
        len(positive_keys - stored_keys)
        <= 0.02 * len(set(delivery_counts) - stored_keys) + 5
    )


def standby_post_placement(result, records, changes):
    points = np.array(
        list(_with_position(_get_primary_incidents(records)).position), dtype=float
    ).reshape(-1, 2)
    assert list(result.post) == list(
        range(1, 1 + min(12, len(np.unique(points, axis=0))))
    )
    squared_distances = (
        (points[:, None] - result[["lon", "lat"]].to_numpy()) ** 2
    ).sum(axis=2)
    for index, post in enumerate(result.itertuples()):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert post.incidents == in_cluster.sum() > 0
        assert np.isclose(
            post.squared_distance, squared_distances[in_cluster, index].sum()
        )
        assert (
            np.hypot(*(points[in_cluster].mean(axis=0) - (post.lon, post.lat))) <= 0.002
        )
    if len(points):
        assert (
            result.squared_distance.sum()
            <= ((points - points.mean(axis=0)) ** 2).sum() / 8
        )


def response_time_model(result, records, changes):
    rows = _join_on_incident(_get_valid_responses(records), result)
    assert (rows.actual_seconds == rows.seconds).all()
    assert (rows.is_test == (rows.alarmdttm >= TEST_FROM)).all()
    assert rows.predicted_seconds.between(0, 1e12).all()
    test = result[result.is_test]
    training = result[~result.is_test]
    if len(training) >= ENOUGH_ROWS:
        mae = (test.actual_seconds - test.predicted_seconds).abs().mean()
        assert (
            mae
            <= 0.7
            * (test.actual_seconds - training.actual_seconds.median()).abs().mean()
        )


def fire_classifier(result, records, changes):
    rows = _join_on_incident(_get_primary_incidents(records, "alarmdttm"), result)
    labels = [
        None if text is None else text.startswith("1") for text in rows.primarysituation
    ]
    assert list(rows.is_fire) == labels
    assert (rows.is_test == (rows.alarmdttm >= TEST_FROM)).all()
    assert rows.fire_probability.between(0, 1).all()
    if (~result.is_test).sum() >= ENOUGH_ROWS:
        test = result[result.is_test].dropna()
        positive_ranks = test.fire_probability.rank()[test.is_fire.astype(bool)]
        roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(test) - len(positive_ranks)
        )
        assert roc_auc >= 0.85


def district_imputation(result, records, changes):
    rows = _with_position(records)
    is_held_out = rows.supervisordistrict.isna() | (
        pd.to_datetime(rows.incidentdate) >= TEST_FROM
    )
    training = rows[~is_held_out]
    scored = rows[is_held_out]
    assert sorted(_get_record_keys(result)) == sorted(_get_record_keys(scored))
    assert ((result.row_role == "fill") == result.supervisordistrict.isna()).all()
    assert set(result.predicted_district) <= (
        set(training.supervisordistrict) or {None}
    )
    districts_per_position = (
        scored.merge(result, on=KEY).groupby("position").predicted_district.nunique()
    )
    assert (districts_per_position <= 1).all()
    if len(training) >= ENOUGH_ROWS:
        test = result[result.row_role == "test"]
        assert (test.predicted_district == test.supervisordistrict).mean() >= 0.9


def demand_forecast(result, records, changes):
    counts = (
        _get_primary_incidents(records)
        .groupby(["battalion", "incidentdate"])
        .size()
        .to_dict()
    )
    last_day = max((day for _, day in counts), default=TEST_FROM.date())
    forecast_days = [last_day - timedelta(offset) for offset in range(182)]
    training_counts = {
        key: count for key, count in counts.items() if key[1] < forecast_days[-1]
    }
    expected_keys = itertools.product(
        {battalion for battalion, _ in training_counts}, forecast_days
    )
    result_keys = list(zip(result.battalion, result.date_day))
    assert sorted(result_keys) == sorted(expected_keys)
    assert list(result.actual) == [counts.get(key, 0) for key in result_keys]
    assert result.forecast.between(0, 1e12).all()
    if sum(training_counts.values()) >= ENOUGH_ROWS:
        seasonal_baseline = [
            counts.get((battalion, day - timedelta(364)), 0)
            for battalion, day in result_keys
        ]
        assert math.dist(result.actual, result.forecast) <= math.dist(
            result.actual, seasonal_baseline
        )
        assert abs(result.forecast.sum() / result.actual.sum() - 1) <= 0.2


def unusual_record_scores(result, records, changes):
    assert sorted(_get_record_keys(result)) == sorted(_get_record_keys(records))
    assert result.score.between(0, 200).all()
    assert result.score.is_monotonic_decreasing
