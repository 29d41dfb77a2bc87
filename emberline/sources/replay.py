"""Replay archived deliveries as files, to rebuild a warehouse or feed a stream."""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberline.functions.csv_text import (
    ends_inside_quotes,
    is_malformed,
    is_well_quoted,
)
from emberline.functions.times import timestamp_ntz_literal
from emberline.operators.skew import broadcast_if_small
from emberline.sources.csv_records import CsvText
from emberline.sources.files import Location
from emberline.sources.scratch import create_local_df

# Stops an unclosed quote from matching a quote on a later line, while keeping its record malformed.
UNCLOSED_QUOTE_SUFFIX = '"<unclosed>'

# The low 33 bits of `monotonically_increasing_id` hold the row number within a partition.
_ROWS_PER_PARTITION = 2**33


class ReplayedInbox:
    """An inbox populated from an archive that tracks the archived metadata of each delivery."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.files: dict[str, Row] = {}

    def deliver(self, archive: CsvText) -> None:
        self.files |= restore_deliveries(archive, self.folder)

    def received_at(self, delivery: Location) -> datetime:
        return self.files[delivery.name].received_at


def restore_deliveries(archive: CsvText, inbox: Location) -> dict[str, Row]:
    """Write archived CSV files so that each archived record reads back as exactly one record.

    Malformed records are flattened to a single line, because the reader splits them line by line.
    """
    header = F.col("header_text")
    record = F.col("record_text")
    files_df = archive.files.fillna("", "header_text")
    is_invalid = ~is_well_quoted(header) | is_malformed(record, header)
    may_span_lines = record.contains('"') | record.contains("\n")
    lines_df = archive.lines.join(broadcast_if_small(files_df), "file_id").select(
        "file_id",
        "line_id",
        _flatten_malformed_record(record, may_span_lines & is_invalid).alias(
            "record_text"
        ),
    )
    files_df = files_df.withColumn(
        "header_text", _flatten_malformed_record(header, ~is_well_quoted(header))
    )
    return write_deliveries(CsvText(files_df, lines_df), inbox)


def _flatten_malformed_record(record: Column, is_invalid: Column) -> Column:
    escaped = F.replace(record, F.lit("\n"), F.lit("\\n"))
    suffix = F.when(ends_inside_quotes(record), UNCLOSED_QUOTE_SUFFIX)
    return F.when(is_invalid, F.concat_ws("", escaped, suffix)).otherwise(record)


def write_deliveries(archive: CsvText, inbox: Location) -> dict[str, Row]:
    """Write each file verbatim to `inbox` as a folder of part files, each with the header.

    Folder names sort by `received_at`, then `file_id`. Returns the archive rows by folder name.
    """
    sorted_files = sorted(
        archive.files.collect(), key=lambda file: (file.received_at, file.file_id)
    )
    files_by_number = {
        f"{number:06d}": file
        for number, file in enumerate(sorted_files, len(inbox.children()))
    }
    files_df = broadcast_if_small(
        create_local_df(
            inbox.spark,
            [
                (number, file.file_id, file.header_text or "")
                for number, file in files_by_number.items()
            ],
            "delivery string, file_id bigint, header_text string",
        )
    )
    record = F.col("record_text")
    records_df = archive.lines.join(files_df, "file_id").select(
        "delivery", "header_text", "line_id", record
    )
    # Each file gets a row with a null `line_id`, which sorts first and becomes its header line. If
    # a file continues in another partition, the header is prepended to that partition's first record.
    needs_header = F.isnull("line_id") | (F.col("row") % _ROWS_PER_PARTITION == 0)
    (
        records_df.unionByName(files_df.drop("file_id"), allowMissingColumns=True)
        .orderBy("delivery", "line_id")
        .withColumn("row", F.monotonically_increasing_id())
        .select(
            "delivery",
            F.concat_ws("\n", F.when(needs_header, F.col("header_text")), record),
        )
        .write.partitionBy("delivery")
        .mode("append")
        .text(inbox.path)
    )
    return {f"delivery={number}": file for number, file in files_by_number.items()}


def restore_archived_file_ids(
    csv: CsvText, files_by_name: Mapping[str, Row]
) -> CsvText:
    """Map the `file_id` of each replayed delivery back to its original value in the archive."""
    id_mapping = [(name, file.file_id) for name, file in files_by_name.items()]
    lookup_df = broadcast_if_small(
        create_local_df(
            csv.files.sparkSession, id_mapping, "name string, file_id bigint"
        )
    )
    renamed_dfs = (df.withColumnRenamed("file_id", "name") for df in csv)
    return CsvText(*(df.join(lookup_df, "name").drop("name") for df in renamed_dfs))


def split_at_time_midpoint(df: DataFrame, timestamp_col: str) -> Iterator[DataFrame]:
    """Yield the rows up to the midpoint of the range of `timestamp_col`, then those after it."""
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    is_first_half = F.col(timestamp_col) <= timestamp_ntz_literal(
        min_ts and min_ts + (max_ts - min_ts) / 2
    )
    yield df.filter(is_first_half)
    yield df.filter(~is_first_half)
