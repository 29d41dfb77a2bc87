import re
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from emberline.functions.text import normalize_name
from emberline.operators.cleaning import (
    TypeMap,
    align_to_schema,
    cast_strictly,
    coerce_by_type_map,
    inspect_values,
    normalize_column_names,
)
from emberline.queries import steps
from tests.odd_tables import write_tables
from tests.support import create_df, collect_sorted_rows

# The padded and malformed values are synthetic test data.
PARSING_CASES = {
    "string": {
        "\tB01\xa0": "B01",
        "   ": None,
        " nan ": None,
        "NA": None,
        " NA ": "NA",
        "none": "none",
        "01": "01",
        "a \n b\n": "a \n b",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
    },
    "int": {
        " 3 ": 3,
        "3.0": 3,
        "+3.": 3,
        "1e3": 1000,
        "1200e-2": 12,
        "1200e-3": None,
        "0.05E2": 5,
        "0" * 50 + "7": 7,
        "0e99999999999": 0,
        "1e-50": None,
        "3." + "0" * 50 + "1": None,
        "1e2147483647": None,
        "3.5": None,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1,000": None,
        "٣": None,
        ".": None,
    },
    "decimal(38,9)": {
        "1e3": Decimal(1000),
        "-12.50": Decimal("-12.5"),
        ".0000000005": Decimal("1e-9"),
        "-.0000000005": Decimal("-1e-9"),
        ".00000000049": Decimal(0),
        "1e-999999999": Decimal(0),
        "9" * 29: Decimal("9" * 29),
        "9" * 29 + ".9999999999": None,
        "1e29": None,
        "Infinity": None,
    },
    "date": {
        "2023/1/5": date(2023, 1, 5),
        "0023/01/05": date(23, 1, 5),
        "0000/01/05": None,
        "2023/02/30": None,
        "2023/001/05": None,
        "2023-01-05": None,
        "2023/01/05 x": None,
    },
    "timestamp_ntz": {
        "2023/01/01 12:00:00 AM": datetime(2023, 1, 1),
        "2023/1/1 12:5:9 pm": datetime(2023, 1, 1, 12, 5, 9),
        "2023/03/12 02:30:00 AM": datetime(2023, 3, 12, 2, 30),
        "1582/10/10 01:00:00 AM": datetime(1582, 10, 10, 1),
        "2023/01/01 13:00:00 PM": None,
        "2023/01/01 00:00:00 AM": None,
        "2023/01/01 01:00:60 AM": None,
        "2023/01/01": None,
    },
}


def texts(spark, values):
    return create_df(
        spark, {"raw": "string", "x": "string"}, ({"raw": v, "x": v} for v in values)
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("type_name", PARSING_CASES)
def test_coercion_parses_values_exactly(spark, configure, type_name, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    typed_df = coerce_by_type_map(
        texts(spark, PARSING_CASES[type_name]), TypeMap({"x": type_name})
    )
    assert dict(typed_df.dtypes)["x"] == type_name
    assert dict(typed_df.collect()) == PARSING_CASES[type_name]


def test_untrimmed_columns_only_nullify_missing_tokens(spark):
    typed_df = coerce_by_type_map(
        texts(spark, [" x ", "N/A", " nan "]), TypeMap({}, untrimmed=["x"])
    )
    assert dict(typed_df.collect()) == {" x ": " x ", "N/A": None, " nan ": " nan "}


def test_timestamp_format_is_configurable(spark):
    type_map = TypeMap(
        {"x": "timestamp_ntz"}, formats={"x": "dd MMM yyyy'T'HH:mm[:ss]"}
    )
    typed_df = coerce_by_type_map(
        texts(spark, ["05 Jan 2023T21:07", "2023/01/05"]), type_map
    )
    assert collect_sorted_rows(typed_df, "x") == [
        (None,),
        (datetime(2023, 1, 5, 21, 7),),
    ]


@pytest.mark.parametrize("value", ["3.5", "3000000000"])
def test_strict_mode_raises_on_fractional_or_out_of_range_int(spark, value):
    with pytest.raises(SparkRuntimeException, match=f"'{value}' cannot be read as int"):
        coerce_by_type_map(
            texts(spark, [value]), TypeMap({"x": "int"}), strict=True
        ).collect()


def test_strict_mode_coerces_non_numeric_text_to_null(spark):
    typed_df = coerce_by_type_map(
        texts(spark, ["two", "2.0"]), TypeMap({"x": "int"}), strict=True
    )
    assert dict(typed_df.collect()) == {"two": None, "2.0": 2}


def test_inspect_values_reports_first_failure_reason(spark):
    expected = {
        "x": "not_a_number",
        "1e-50": "fractional",
        "1e50": "out_of_range",
        " 7": None,
    }
    inspected_df = inspect_values(
        texts(spark, expected), ["raw"], TypeMap({"x": "int"})
    )
    assert dict(inspected_df.select("raw", "fault").collect()) == expected


def test_normalized_column_names_keep_only_letters_digits_and_underscores(spark):
    df = create_df(
        spark,
        dict.fromkeys(["Incident Number", "data_as_of", "Loss ($)"], "string"),
        [],
    )
    assert normalize_column_names(df).columns == [
        "incidentnumber",
        "data_as_of",
        "loss",
    ]


def test_normalize_name_matches_python_lowercasing_for_all_unicode_uppercase(spark):
    uppercase_chars = "".join(
        c for c in map(chr, range(sys.maxunicode + 1)) if c != c.lower()
    )
    df = texts(spark, [f"{uppercase_chars} (a_1)", None])
    expected = re.sub("[^a-z]", "", uppercase_chars.lower()) + "a_1"
    assert {name for (name,) in df.select(normalize_name(df.x)).collect()} == {
        expected,
        None,
    }


@pytest.mark.parametrize("names", [["Zip Code", "zip-code"], ["id", "(%)"]])
def test_rejects_colliding_or_empty_column_names(spark, names):
    with pytest.raises(ValueError, match="collide or become empty"):
        normalize_column_names(create_df(spark, dict.fromkeys(names, "string"), []))


def test_align_to_schema_reorders_drops_and_adds_columns(spark):
    aligned_df = align_to_schema(texts(spark, ["7"]), {"new": "date", "x": "int"})
    assert aligned_df.dtypes == [("new", "date"), ("x", "int")]
    assert collect_sorted_rows(aligned_df) == [(None, 7)]


@pytest.mark.parametrize(
    ("type_name", "good", "bad"),
    [
        ("int", " 3 ", "abc"),
        ("decimal(38,9)", "1e3", "1,000"),
        ("date", "2023/1/5", "2023/13/45"),
        ("timestamp_ntz", "2023/1/1 12:5:9 pm", "nope"),
    ],
)
def test_strict_cast_allows_missing_values_and_raises_on_unparseable_values(
    spark, type_name, good, bad
):
    type_map = TypeMap({"x": type_name})
    typed_df = cast_strictly(texts(spark, [good, " nan "]), type_map)
    assert dict(typed_df.collect()) == {
        good: PARSING_CASES[type_name][good],
        " nan ": None,
    }
    with pytest.raises(SparkRuntimeException, match=f"'{bad}' cannot be read"):
        cast_strictly(texts(spark, [good, bad]), type_map).collect()


def test_missing_tokens_include_padded_and_blank_strings(spark, tmp_path):
    values = [" nan ", "None ", "\t", "N/A", " N/A", "none"]
    feed = [{"city": value, "data_loaded_at": value} for value in values]
    result_df = steps.nullify_tokens(
        spark, str(write_tables(tmp_path, {"incident_feed": feed}))
    )
    expected = {("city", value, 1) for value in values[:4]} | {
        ("data_loaded_at", "N/A", 1)
    }
    assert set(result_df.collect()) == expected
