"""Queries that run individual pipeline steps in isolation to show their effect on the data.

Conversion queries return one row per distinct input, with its result and its count in `rows`.
"""

from collections.abc import Callable, Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions import text
from emberline.functions.csv_text import split_fields
from emberline.functions.keys import all_not_null
from emberline.operators import cleaning, dimensions, marks
from emberline.operators.filters import where_computed
from emberline.operators.profiling import value_counts
from emberline.operators.skew import broadcast_if_small
from emberline.plans import deliveries, load, load_audits, models, reports, star_audits
from emberline.queries.dataset import Dataset
from emberline.schema import (
    DECIMAL,
    UPDATED_AT,
    FACT_KEY,
    FIELD_NAMES,
    FIELD_TYPES,
    LOADED_AT,
    RAW_KEY,
    TIMESTAMP,
    UNTRIMMED_FIELD_NAMES,
)
from emberline.sources.scratch import create_local_df, scratch_folder
from emberline.sources.tables import KeyedTable, Table


def _convert_feed_values(
    dataset: Dataset, fields: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    return value_counts(dataset.feed(), fields).withColumn(
        "result", convert(F.col("value"))
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct name in the delivered CSV headers to its normalized column name."""
    header = F.col("header_text")
    name_pairs = F.arrays_zip(
        split_fields(header), deliveries.parse_header_names(header)
    )
    files_df = Dataset(spark, data_dir).table("csv_files")
    names_df = files_df.select(F.inline(name_pairs).alias("value", "result")).filter(
        "result IS NOT NULL"
    )
    return names_df.groupBy("value", "result").agg(F.count("*").alias("rows"))


def nullify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in each feed field that are treated as null."""
    value = F.col("value")
    is_untrimmed = F.col("column_name").isin(*UNTRIMMED_FIELD_NAMES)
    cleaned = F.when(is_untrimmed, text.nullify_tokens(value)).otherwise(
        cleaning.clean_text(value)
    )
    return value_counts(Dataset(spark, data_dir).feed(), FIELD_NAMES).filter(
        cleaned.isNull()
    )


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed values that change when whitespace is trimmed."""
    fields = [name for name in FIELD_NAMES if name not in UNTRIMMED_FIELD_NAMES]
    values_df = _convert_feed_values(
        Dataset(spark, data_dir), fields, text.trim_whitespace
    )
    return where_computed(values_df, F.expr("result != value"))


def parse_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct values of the feed's integer fields."""
    return _parse_feed_values(Dataset(spark, data_dir), "int")


def parse_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct values of the feed's decimal fields."""
    return _parse_feed_values(Dataset(spark, data_dir), DECIMAL)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct values of the feed's date fields."""
    return _parse_feed_values(Dataset(spark, data_dir), "date")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct values of the feed's timestamp fields, which use a 12-hour format."""
    return _parse_feed_values(Dataset(spark, data_dir), TIMESTAMP)


def _parse_feed_values(dataset: Dataset, type_name: str) -> DataFrame:
    fields = [
        name for name, field_type in FIELD_TYPES.items() if field_type == type_name
    ]
    parse_spec = cleaning.ParseSpec(type_name)
    return _convert_feed_values(
        dataset, fields, lambda raw: parse_spec.parse(cleaning.clean_text(raw))
    )


def strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast the feed's non-string fields, listing each row's invalid columns in `refused`.

    One invalid value would fail the whole cast, so affected rows have all these fields nulled first.
    """
    types = {
        name: field_type
        for name, field_type in FIELD_TYPES.items()
        if field_type != "string"
    }
    type_map = cleaning.TypeMap(types)
    raw_df = Dataset(spark, data_dir).feed().select("row_id", *types)
    validated_df = raw_df.withColumn(
        "refused", cleaning.unreadable_columns(raw_df, type_map)
    )
    masked_exprs = (f"if(size(refused) = 0, {name}, NULL) AS {name}" for name in types)
    return cleaning.cast_strictly(
        validated_df.selectExpr("row_id", "refused", *masked_exprs), type_map
    )


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the changes to the full 66-field schema, filling missing fields with null."""
    changes_df = Dataset(spark, data_dir).changes()
    return cleaning.align_to_schema(changes_df, {"change_id": "bigint", **FIELD_TYPES})


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's keys with the load timestamp set to the feed's latest `drop_at`."""
    feed_df = Dataset(spark, data_dir).feed()
    keys_df = load.clean_extract(feed_df.select("row_id", *RAW_KEY))
    return cleaning.add_load_timestamp(
        keys_df, LOADED_AT, marks.get_watermark(feed_df, "drop_at")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's watermarks for load time and source update time."""
    store_df = Dataset(spark, data_dir).store()
    watermarks = [
        marks.get_watermark(store_df, column) for column in (LOADED_AT, UPDATED_AT)
    ]
    return create_local_df(
        spark, [watermarks], f"last_load {TIMESTAMP}, last_edit {TIMESTAMP}"
    )


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read and accepted (inserts plus updates) across all loads of the feed."""
    dataset = Dataset(spark, data_dir)
    classified_df = load_audits.classify_feed_rows(dataset.store(), dataset.feed())
    accepted_count = F.count_if(F.col("fate") == "accepted")
    return classified_df.agg(
        F.count("*").alias("rows_read"), accepted_count.alias("rows_accepted")
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all 67 columns of the warehouse's raw table."""
    return Dataset(spark, data_dir).warehouse().raw.read()


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 66-column base model as a view, named by a hash of `data_dir`, and read it."""
    view_name = f"{models.BASE_VIEW}_{crc32(data_dir.encode()):x}"
    models.publish_base_view(Dataset(spark, data_dir).store(), view_name)
    return spark.table(view_name)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staging model as a table for analysts and read it back."""
    table = Table(scratch_folder(spark, "staging"))
    table.replace(models.raw_to_staging(Dataset(spark, data_dir).store()))
    return table.read()


def materialize_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staging model with a full load, then upsert the changed rows by key."""
    dataset = Dataset(spark, data_dir)
    table = KeyedTable(scratch_folder(spark, "staging"), FACT_KEY)
    for batch_df in (dataset.store(), load.get_latest_changes(dataset.changes())):
        table.upsert(models.raw_to_staging(batch_df))
    return table.read()


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact-eligible staging rows: those with a non-null date, district and battalion."""
    return models.raw_to_staging(Dataset(spark, data_dir).store()).filter(
        all_not_null(models.MEMBER_COLUMNS)
    )


def filter_since_target_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes dated on or after the latest date in the store's fact table."""
    dataset = Dataset(spark, data_dir)
    latest_date = star_audits.get_latest_fact_date(dataset.store())
    return marks.filter_since(dataset.changes(), "incidentdate", latest_date)


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stations that would populate a station dimension."""
    return dimensions.distinct_members(Dataset(spark, data_dir).store(), "stationarea")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the alarm dates, using the calendar-accurate weekday flag."""
    alarm_dates_df = (
        Dataset(spark, data_dir).store().selectExpr("date(alarmdttm) AS alarm_day")
    )
    return dimensions.build_date_dimension(
        alarm_dates_df, "alarm_day", real_weekdays=True
    )


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the dimension keys of changed records that match all of the store's dimensions."""
    dataset = Dataset(spark, data_dir)
    store_dimensions = models.build_dimensions(models.raw_to_staging(dataset.store()))
    fact_df = models.build_fact(
        models.raw_to_staging(load.get_latest_changes(dataset.changes())),
        store_dimensions,
    )
    return fact_df.select(*FACT_KEY, *models.DIMENSION_KEYS)


def join_fact_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archived fact table to the district dimension to get each record's district name."""
    dataset = Dataset(spark, data_dir)
    districts_df = broadcast_if_small(dataset.archive("dim_district"))
    return (
        dataset.archive("fact")
        .join(districts_df, "district_key")
        .select(*FACT_KEY, "district_name")
    )


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored records, and those with a primary situation, per city and property use."""
    grouped = Dataset(spark, data_dir).store().groupBy("city", "propertyuse")
    return grouped.agg(
        F.count("*").alias("records"), F.count("primarysituation").alias("classified")
    )


def grouped_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of suppression units per station."""
    by_station = Dataset(spark, data_dir).store().groupBy("stationarea")
    return by_station.agg(F.avg("suppressionunits").alias("average_suppression_units"))


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call log: all stored records sorted by alarm time descending, nulls last."""
    call_log_df = (
        Dataset(spark, data_dir)
        .store()
        .select("alarmdttm", *RAW_KEY, "primarysituation")
    )
    return call_log_df.orderBy(F.desc_nulls_last("alarmdttm"), *RAW_KEY)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived star schema's yearly report to CSV and read it back."""
    dataset = Dataset(spark, data_dir)
    report_df = reports.incidents_per_year(
        dataset.archive("fact"), dataset.archive("dim_time")
    )
    report_path = scratch_folder(spark, "reports") / "incidents_per_year.csv"
    reports.export_report(report_df, report_path)
    return reports.read_report(report_path, report_df.schema)
