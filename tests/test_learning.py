"""Edge case tests for the ML models. Accuracy on held-out rows is checked in `laws`."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from emberline.learning import dispatch, districts, forecast, outliers, placement
from emberline.schema import RAW_TYPES
from tests.support import assert_same_rows, create_df, collect_sorted_rows

TRAIN_TEST_CUTOFF = datetime(2025, 1, 1)


@pytest.fixture
def store(spark):
    def create_raw_df(rows):
        keys = (
            {"incidentnumber": str(n), "exposurenumber": 0} for n in range(len(rows))
        )
        return create_df(spark, RAW_TYPES, (key | row for key, row in zip(keys, rows)))

    return create_raw_df


@pytest.mark.parametrize("positions", [1, 3, 12])
def test_places_one_post_per_location_when_locations_are_few(store, positions):
    # One location dominates, and the others are spaced far more closely than the tolerance.
    points = [f"POINT (5.{n:06d} 5)" for n in range(positions)] + [
        "POINT (5.0 5.0)"
    ] * 500
    posts = placement.place_posts(
        store([{"point": point} for point in points])
    ).collect()
    assert [post.incidents for post in posts] == [501] + [1] * (positions - 1)


def test_dispatch_models_do_not_leak_held_out_labels(store, folder):
    def train_and_score(run_name: str, held_out_minutes: int, held_out_situation: str):
        rows = []
        for day in range(-40, 20):
            alarm_time = TRAIN_TEST_CUTOFF + timedelta(day)
            station = day % 2
            minutes = held_out_minutes if day >= 0 else 3 + 5 * station
            rows.append(
                {
                    "alarmdttm": alarm_time,
                    "arrivaldttm": alarm_time + timedelta(minutes=minutes),
                    "stationarea": str(station) if day < 10 else "never seen",
                    "primarysituation": (
                        held_out_situation if day >= 0 else str(station)
                    ),
                }
            )
        times_df = dispatch.predict_response_times(
            store(rows), folder / run_name / "time", TRAIN_TEST_CUTOFF
        )
        fires_df = dispatch.predict_fires(
            store(rows), folder / run_name / "fire", TRAIN_TEST_CUTOFF
        )
        joined_df = times_df.join(fires_df, "incidentnumber")
        return joined_df.select(
            "incidentnumber", "predicted_seconds", "fire_probability"
        )

    assert_same_rows(
        train_and_score("slow", 90, "111"),
        collect_sorted_rows(train_and_score("fast", 1, "700")),
    )


def test_imputes_district_for_location_far_from_training_data(store):
    labeled_points = [("1 1", "A"), ("1 1", "A"), ("1 1", "typo"), ("1.01 1", "B")]
    rows = [
        {"point": f"POINT ({coords})", "supervisordistrict": name}
        for coords, name in labeled_points
    ]
    rows += [
        {"point": f"POINT ({coords})"} for coords in ("1 1", "1.0101 1", "-120 -60")
    ]
    imputed_df = districts.impute_districts(store(rows), TRAIN_TEST_CUTOFF.date())
    predicted = collect_sorted_rows(imputed_df, "incidentnumber", "predicted_district")
    assert predicted == [("4", "A"), ("5", "B"), ("6", "A")]


def test_forecast_captures_weekly_seasonality_without_leaking_holdout_days(store):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(364 + 14)]
    counts = [
        50 if n >= 364 else 6 if day.weekday() == 5 else 2 for n, day in enumerate(days)
    ]
    rows = [
        {"battalion": "B", "incidentdate": d}
        for d, n in zip(days, counts)
        for _ in range(n)
    ]
    result = forecast.backtest_demand(store(rows), horizon_days=14).collect()
    assert sorted(row.date_day for row in result) == days[364:]
    for row in result:
        assert row.forecast == pytest.approx(
            6 if row.date_day.weekday() == 5 else 2, rel=0.12
        )


def test_oldest_rows_still_affect_forecast(store):
    def forecast_by_battalion(old_day: date) -> dict[str, float]:
        incidents = [("B", date(2025, 1, 1) + timedelta(n)) for n in range(30)]
        incidents += [("B", date(2018, 1, 1)), ("long gone", old_day)]
        df = store(
            [{"battalion": name, "incidentdate": day} for name, day in incidents]
        )
        return dict(
            collect_sorted_rows(
                forecast.backtest_demand(df, horizon_days=1), "battalion", "forecast"
            )
        )

    baseline = forecast_by_battalion(date(2018, 1, 4))
    shifted = forecast_by_battalion(date(2018, 6, 6))
    assert baseline["long gone"] > 0
    assert baseline["B"] != pytest.approx(shifted["B"], rel=1e-4)


def test_fire_model_distinguishes_between_large_unit_counts(store, folder):
    calls = [(9, "700 False"), (14, "111 Fire")] * 20
    rows = [
        {
            "alarmdttm": datetime(2024, 1, 1),
            "suppressionunits": units,
            "primarysituation": situation,
        }
        for units, situation in calls
    ]
    predictions = dispatch.predict_fires(
        store(rows), folder / "model", TRAIN_TEST_CUTOFF
    ).collect()
    assert all(round(row.fire_probability) == row.is_fire for row in predictions)


def test_injected_outliers_rank_first_and_report_anomalous_feature(store):
    rng = random.Random(4)

    def make_incident(situation: str, units: int, minutes: float, loss: int) -> dict:
        return {
            "primarysituation": situation,
            "suppressionunits": units,
            "alarmdttm": TRAIN_TEST_CUTOFF,
            "closedttm": TRAIN_TEST_CUTOFF + timedelta(minutes=minutes),
            "estimatedpropertyloss": Decimal(loss),
        }

    # Each injected value is typical for a fire, so it is an outlier only within its own situation.
    rows = [
        make_incident("700 False", 12, 10, 0),
        make_incident("700 false", 1, 200, 0),
        make_incident("700", 1, 10, 50_000),
    ]
    rows += [make_incident("700 False", 1, rng.uniform(5, 20), 0) for _ in range(200)]
    rows += [
        make_incident("111 Fire", rng.randint(6, 14), rng.uniform(90, 240), 50_000)
        for _ in range(200)
    ]
    top_outliers_df = outliers.score_records(store(rows)).limit(3)
    anomalous_features = collect_sorted_rows(
        top_outliers_df, "incidentnumber", "most_unusual"
    )
    assert anomalous_features == [("0", "units"), ("1", "minutes"), ("2", "loss")]
