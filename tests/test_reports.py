from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from emberline.plans import reports
from emberline.queries import reports as report_queries
from emberline.queries import steps
from emberline.sources.scratch import create_local_df
from tests.odd_tables import write_tables


def test_reports_and_call_log_are_sorted_with_nulls_last(spark, tmp_path):
    facts = [
        (0, "a", "-", 2),
        (1, "a", "y", 2),
        (2, "b", "x", 2),
        (2, "c", "z", 9),
        (2, "c", "z", 1),
    ]
    fact_columns = (
        "incident_time_key",
        "primary_situation",
        "battalion_key",
        "suppression_units",
    )
    days = [None, date(2013, 1, 1), date(2012, 1, 1)]
    alarm_times = {
        "a": None,
        "d": datetime(2020, 1, 1),
        "c": datetime(2021, 1, 1),
        "b": datetime(2020, 1, 1),
    }
    tables = {
        "archive_fact": [
            dict(zip(fact_columns, fact), incident_number="1") for fact in facts
        ],
        "archive_dim_time": [
            {"time_key": key, "date_day": day} for key, day in enumerate(days)
        ],
        "archive_dim_battalion": [
            {"battalion_key": key, "battalion_name": key.strip("-") or None}
            for key in "-yxz"
        ],
        "incident_store": [
            {"incidentnumber": n, "alarmdttm": alarm_time}
            for n, alarm_time in alarm_times.items()
        ],
    }
    data_dir = str(write_tables(tmp_path, tables))

    assert report_queries.incidents_per_year(spark, data_dir).collect() == [
        (2012, 3),
        (2013, 1),
        (None, 1),
    ]
    by_situation = report_queries.incidents_by_situation_year(spark, data_dir).collect()
    assert by_situation == [
        (2012, "c", 2),
        (2012, "b", 1),
        (2013, "a", 1),
        (None, "a", 1),
    ]
    by_battalion = report_queries.avg_units_per_battalion(spark, data_dir).collect()
    assert by_battalion == [("z", 5.0), ("x", 2.0), ("y", 2.0), (None, 2.0)]
    assert [
        row.incidentnumber for row in steps.order_by(spark, data_dir).collect()
    ] == list("cbda")


def test_csv_export_round_trips_null_empty_and_quoted_names(spark, folder):
    rows = [(None, 1.5), ("", None), ('a,"b"\n', 2.0), (" ", 0.0)]
    report_df = create_local_df(spark, rows, "name string, units double").coalesce(1)
    reports.export_report(report_df, folder / "report.csv")
    actual = reports.read_report(folder / "report.csv", report_df.schema).collect()
    assert actual == [
        (row_number, *row) for row_number, row in enumerate(rows, start=1)
    ]


def test_failed_write_preserves_existing_report(tmp_path, folder):
    (tmp_path / "report.csv").write_text("old")
    with pytest.raises(Py4JJavaError):
        (folder / "report.csv").write_joined(
            "new header\n", [folder / "a part that was lost"]
        )
    assert (tmp_path / "report.csv").read_text() == "old"
