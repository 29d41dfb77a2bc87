"""Parsing and validation of delivered CSV files whose headers are subject to schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.csv_text import is_malformed, is_well_quoted, split_fields
from emberline.functions.text import is_blank, normalize_name, string_array_literal
from emberline.operators.cleaning import TypeMap, coerce_by_type_map
from emberline.operators.filters import where_computed
from emberline.operators.skew import broadcast_if_small
from emberline.plans.load import (
    CONTROL_FIELDS,
    clean_extract,
    finish_cleaning,
    missing_key_reason,
)
from emberline.schema import FIELD_NAMES, FIELD_TYPES, LOADED_AT, RAW_KEY, TIMESTAMP
from emberline.sources.csv_records import CsvText
from emberline.sources.tables import Table


def parse_header_names(header: Column) -> Column:
    """Parse a header into normalized column names; empty if it is null, blank or badly quoted."""
    names = F.transform(split_fields(header), normalize_name)
    return F.when(~is_blank(header) & is_well_quoted(header), names).otherwise(
        F.array()
    )


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's column `names`, their differences from the schema, and a `loadable` flag.

    A file may omit any non-key field. An unknown or duplicate column rejects the whole file.
    """
    names = F.col("names")
    expected_names = string_array_literal(FIELD_NAMES)
    duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    has_key = ~F.arrays_overlap("missing_columns", string_array_literal(RAW_KEY))
    return (
        files_df.withColumn("names", parse_header_names(F.col("header_text")))
        .withColumns(
            {
                "unknown_columns": F.sort_array(F.array_except(names, expected_names)),
                "missing_columns": F.sort_array(F.array_except(expected_names, names)),
                "repeated_columns": F.sort_array(F.array_distinct(duplicates)),
            }
        )
        .withColumn(
            "loadable",
            has_key & F.expr("size(unknown_columns || repeated_columns) = 0"),
        )
    )


def report_header_drift(csv: CsvText) -> DataFrame:
    """Return each file's header validation result and its number of `records`."""
    counts_df = csv.lines.groupBy("file_id").count()
    report_df = validate_headers(csv.files).join(counts_df, "file_id", "left")
    return report_df.withColumn("records", F.zeroifnull("count")).drop("count", "names")


def infer_table_definitions(files_df: DataFrame) -> DataFrame:
    """Derive a raw table schema from each header. Types are never inferred from data values."""
    name = F.col("column_name")
    declared_types = F.map_from_arrays(
        string_array_literal(FIELD_TYPES), string_array_literal(FIELD_TYPES.values())
    )
    column_type = F.when(F.col("place") == F.size("names"), TIMESTAMP).otherwise(
        F.coalesce(F.try_element_at(declared_types, name), F.lit("string"))
    )
    name_count = F.count("*").over(Window.partitionBy("file_id", "column_name"))
    exploded_columns = F.posexplode(F.array_append("names", LOADED_AT)).alias(
        "place", "column_name"
    )
    return (
        files_df.select(
            "file_id", parse_header_names(F.col("header_text")).alias("names")
        )
        .filter("size(names) > 0")
        .select("*", exploded_columns)
        .select(
            "file_id",
            (F.col("place") + 1).alias("ordinal"),
            name,
            column_type.alias("column_type"),
            name.isin(RAW_KEY).alias("is_key"),
            ((name != "") & (name_count == 1)).alias("is_usable"),
        )
    )


def create_table_from_header(
    table: Table, files_df: DataFrame, order: Sequence[str]
) -> None:
    """Create an empty typed table, if absent, from the first header with non-empty unique names."""
    if table.exists():
        return
    columns = F.sort_array(
        F.collect_list(F.struct("ordinal", "column_name", "column_type"))
    )
    first_header = (
        infer_table_definitions(files_df)
        .groupBy("file_id")
        .agg(columns.alias("columns"), F.bool_and("is_usable").alias("is_usable"))
        .filter("is_usable")
        .join(files_df, "file_id")
        .orderBy(*order)
        .first()
    )
    if first_header:
        table.create(
            {
                column.column_name: column.column_type
                for column in first_header["columns"]
            }
        )


def parse_records(csv: CsvText, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Parse `fields` from each record as string columns, or set the `reason` it cannot be parsed.

    Each header becomes an array of column indexes, so one query plan handles any number of headers.
    """
    indexes = F.transform(
        string_array_literal(fields), lambda name: F.array_position("names", name) - 1
    )
    headers_df = validate_headers(csv.files).select(
        "file_id",
        "loadable",
        F.size("names").alias("width"),
        indexes.cast("array<int>").alias("places"),
    )
    record = F.col("record_text")
    reason = (
        F.when(F.isnull("loadable"), "unknown_file")
        .when(~F.col("loadable"), "file_refused")
        .when(is_blank(record), "blank")
        .when(~is_well_quoted(record) | (F.size("cells") > F.col("width")), "malformed")
    )
    return (
        csv.lines.join(broadcast_if_small(headers_df), "file_id", "left")
        .withColumn("cells", split_fields(record))
        .withColumn("reason", reason)
        .withColumn("cells", F.expr("if(reason IS NULL, cells, NULL)"))
        .selectExpr(
            *csv.lines.columns,
            "reason",
            *(f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(fields)),
        )
    )


def select_valid_text_rows(csv: CsvText) -> DataFrame:
    """Return the well-formed records of loadable files as 66 string columns.

    Missing-value tokens are converted to null.
    """
    valid_df = where_computed(parse_records(csv), F.isnull("reason")).drop(
        "reason", "record_text"
    )
    return coerce_by_type_map(valid_df, TypeMap({}, untrimmed=FIELD_NAMES))


def screen_records(csv: CsvText, fields: Sequence[str] = CONTROL_FIELDS) -> DataFrame:
    """Parse and cast `fields` for every record, setting `reason` on those that cannot be loaded."""
    typed_df = clean_extract(parse_records(csv, fields))
    return typed_df.withColumn("reason", F.coalesce("reason", missing_key_reason()))


def finish_records(
    validated_df: DataFrame, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse and cast the remaining fields of validated records that share the header `names`."""
    remaining_exprs = (
        f"get(cells, {index}) AS {name}"
        for index, name in enumerate(names)
        if name in FIELD_TYPES and name not in CONTROL_FIELDS
    )
    split_df = validated_df.withColumn("cells", split_fields(F.col("record_text")))
    return finish_cleaning(
        split_df.selectExpr(*validated_df.columns, *remaining_exprs), strict
    )


def rejected_records(csv: CsvText) -> DataFrame:
    """Return the records that cannot be loaded, each with the first reason that applies."""
    rejected_df = where_computed(screen_records(csv, RAW_KEY), F.isnotnull("reason"))
    return rejected_df.select("line_id", "file_id", "reason", "record_text")


def classify_and_quarantine_records(csv: CsvText, quarantine: Table) -> DataFrame:
    """Return every record read from the files with its `status`: kept, blank or malformed.

    Malformed records are single lines, and overwrite the contents of `quarantine`.
    """
    record = F.col("record_text")
    status = (
        F.when(is_blank(record), "blank")
        .when(is_malformed(record, F.col("header_text")), "malformed")
        .otherwise("kept")
    )
    classified_df = (
        csv.lines.join(broadcast_if_small(csv.files), "file_id")
        .select("file_id", "line_id", "line_count", status.alias("status"), record)
        .withColumnRenamed("line_id", "first_line")
    )
    quarantine.replace(
        classified_df.filter("status = 'malformed'").drop("line_count", "status")
    )
    return classified_df


def count_redelivered_records(csv: CsvText) -> DataFrame:
    """For each file with records, count those that exactly duplicate a record in an earlier file.

    Records are compared by hash and pre-aggregated per file, so each window partition has at most
    one row per file.
    """
    arrivals_df = csv.files.select(
        "file_id", F.struct("received_at", "file_id").alias("arrival")
    )
    first_arrival = F.min("arrival").over(Window.partitionBy("digest"))
    return (
        csv.lines.groupBy(
            "file_id", F.unhex(F.sha2("record_text", 256)).alias("digest")
        )
        .count()
        .join(broadcast_if_small(arrivals_df), "file_id")
        .withColumn("is_resent", F.col("arrival") > first_arrival)
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("records"),
            F.expr("sum(if(is_resent, count, 0)) AS resent"),
        )
        .withColumn("is_all_resent", F.expr("resent = records"))
    )
