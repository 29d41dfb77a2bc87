"""Read CSV files as raw text records, parallelizing within each file.

Spark's CSV source reads a file with quoted line breaks in a single task, however large the file,
and silently repairs malformed quoting. This reader scans each file once as splittable text. Each
task assembles the records contained in its split and writes them without a shuffle. Lines that
cannot be resolved within a split are reduced to one parse transition per split, and only those
transitions are grouped by file to find the records that cross split boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.operators.skew import broadcast_if_small
from emberline.session import run_in_parallel, register_pickle_by_value
from emberline.sources.csv_quotes import (
    UNCLOSED_QUOTE_PATTERN,
    ParseTransition,
    Header,
    OpenRecordTracker,
    compute_transition,
    is_record_boundary,
    read_header,
)
from emberline.sources.files import Location
from emberline.sources.scratch import create_local_df, materialize

# Options that let text round-trip unchanged through Spark's built-in CSV writer and reader.
STANDARD_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_BLOCK_KEY = ["_part", "_block"]

# Bin size, in lines, that turns the range join between lines and record spans into an equi-join.
_JOIN_LINES = 4096

_BATCH_ROWS = 10_000

register_pickle_by_value(__name__, OpenRecordTracker.__module__)


class CsvText(NamedTuple):
    """Raw CSV text that has not been parsed into fields.

    `files` has `file_id` and `header_text`. `lines` has `file_id`, `record_text` and a `line_id`
    that increases in file order.
    """

    files: DataFrame
    lines: DataFrame


# Adds row-level columns to the lines. They are computed during the scan and stored with the text.
EnrichFn = Callable[[CsvText], DataFrame]


class _PartFile(NamedTuple):
    number: int
    file_id: str
    header: Header


def read_csv_text(
    folder: Location, names: Sequence[str] | None = None, **options
) -> CsvText:
    """Read the named deliveries in a folder, or all of them. Each name becomes a `file_id`.

    A delivery is a CSV file, or a folder of part files ordered by name. A missing path raises an
    error. Options are passed to `read_csv_files`.
    """
    deliveries = (
        folder.children() if names is None else [folder / name for name in names]
    )
    files_by_id = {delivery.name: delivery.files() for delivery in deliveries}
    return read_csv_files(folder.spark, files_by_id, **options)


def read_csv_files(
    spark: SparkSession,
    deliveries: Mapping[str, Sequence[Location]],
    enrich: EnrichFn = lambda csv: csv.lines,
    detect_crlf: bool = True,
    numbered: bool = True,
) -> CsvText:
    """Read deliveries from a mapping of `file_id` to part files. Every part starts with the header.

    A record's `line_id` is the 1-based number of its first line in the delivery, excluding headers.
    Together, `line_id` and `line_count` cover every line exactly once. `header_text` is null if the
    delivery is empty or its parts have different headers. Records end in CRLF if their header does,
    unless `detect_crlf` is false. If `numbered` is false, `line_id` is omitted.
    """
    files = [(file_id, file) for file_id, parts in deliveries.items() for file in parts]
    headers = run_in_parallel(
        spark, (partial(_read_file_header, file) for _, file in files)
    )
    headers = [
        header._replace(uses_crlf=header.uses_crlf and detect_crlf)
        for header in headers
    ]
    parts = {}
    header_texts = {file_id: set() for file_id in deliveries}
    for (file_id, file), header in zip(files, headers):
        parts[file.url] = _PartFile(len(parts), file_id, header)
        header_texts[file_id] |= {header.text} - {None}
    header_rows = [
        (file_id, min(texts) if len(texts) == 1 else None)
        for file_id, texts in header_texts.items()
    ]
    files_df = create_local_df(spark, header_rows, "file_id string, header_text string")

    text_df = spark.read.schema("value string").text(
        [file.pattern for _, file in files], lineSep="\n"
    )
    scanned_df = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value) AS line"
    ).mapInArrow(
        partial(_scan, parts=parts),
        "file_id string, line_id bigint, line_count bigint, record_text binary,"
        " _part int, _block bigint, _crlf boolean, _opens boolean",
    )
    records_df = scanned_df.withColumn(
        "record_text", F.col("record_text").cast("string")
    )
    staged_df = materialize(
        enrich(CsvText(files_df, records_df)), partition_by="file_id"
    )
    jobs = [
        staged_df.where("_opens").isEmpty,
        lambda: _assign_line_ids(staged_df) if numbered else staged_df,
    ]
    is_resolved, lines = run_in_parallel(spark, jobs)
    if not is_resolved:
        lines = lines if numbered else _assign_line_ids(staged_df)
        lines = _merge_boundary_records(
            lines, headers, lambda df: enrich(CsvText(files_df, df))
        )
    lines = lines.drop(*_BLOCK_KEY, "_crlf", "_opens")
    return CsvText(files_df, lines if numbered else lines.drop("line_id"))


def _read_file_header(file: Location) -> Header:
    with file.lines() as lines:
        return read_header(lines)


def _scan(
    batches: Iterator[pa.RecordBatch], parts: Mapping[str, _PartFile]
) -> Iterator[pa.RecordBatch]:
    split_key, reader = None, None
    for batch in filter(len, batches):
        paths, offsets, lines = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        for start, end in pairwise([0, *np.flatnonzero(is_new_split) + 1, len(batch)]):
            if split_key != (
                split_key := (paths[start].as_py(), offsets[start].as_py())
            ):
                reader = _BlockReader(parts[split_key[0]], split_key[1])
            yield reader.read(lines[start:end])


class _BlockReader:
    """Assembles the records of one file split, batch by batch, without buffering lines.

    A line that may or may not belong to a multiline record is emitted as its own row. If such a
    line contains a quote, `_opens` is non-null and indicates whether it may start a record.
    """

    def __init__(self, part: _PartFile, start: int):
        self._part, self._start = part, start
        self._header_lines = 0 if start else part.header.lines
        self._is_certain, self._lines_read = start == 0, 0

    def read(self, lines: pa.Array) -> pa.RecordBatch:
        skip_count = min(self._header_lines, len(lines))
        self._header_lines -= skip_count
        lines = lines[skip_count:].cast(pa.binary())
        is_record_start, is_unresolved, opens_quote = self._follow_quotes(lines)
        record_starts = np.flatnonzero(is_record_start)
        offsets = np.r_[record_starts, len(lines)]
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines), b"\n"
        )
        ends_in_crlf = pc.and_(pc.ends_with(records, "\r"), self._part.header.uses_crlf)
        columns = {
            "file_id": pa.repeat(self._part.file_id, len(record_starts)),
            "line_id": self._lines_read + record_starts + 1,
            "line_count": np.diff(offsets),
            "record_text": pc.if_else(
                ends_in_crlf, pc.binary_slice(records, 0, -1), records
            ),
            "_part": np.full(len(record_starts), self._part.number, np.int32),
            "_block": np.full(len(record_starts), self._start),
            "_crlf": ends_in_crlf,
            "_opens": pa.array(
                opens_quote[record_starts], mask=~is_unresolved[record_starts]
            ),
        }
        self._lines_read += len(lines)
        return pa.record_batch(columns)

    def _follow_quotes(
        self, lines: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        has_quote = np.array(pc.match_substring(lines, '"'))
        is_record_start, is_unresolved, opens_quote = (
            np.full(len(lines), flag) for flag in (True, False, False)
        )
        opens_quote[has_quote] = pc.match_substring_regex(
            lines.filter(has_quote), UNCLOSED_QUOTE_PATTERN
        )
        tracker = OpenRecordTracker(
            self._part.header.width, self._part.header.uses_crlf
        )
        for index in np.flatnonzero(has_quote).tolist():
            if not self._is_certain:
                is_unresolved[index] = True
                self._is_certain = is_record_boundary(lines[index].as_py())
            elif opens_quote[index] or tracker.first is not None:
                first_index = tracker.feed(index, lines[index].as_py())
                if first_index is not None:
                    is_record_start[first_index + 1 : index + 1] = False
        if tracker.first is not None:
            is_unresolved[tracker.first :] = has_quote[tracker.first :]
            self._is_certain = False
        return is_record_start, is_unresolved, opens_quote


def _assign_line_ids(df: DataFrame) -> DataFrame:
    """Convert `line_id` from a position within its split to a position within its delivery."""
    window = Window.partitionBy("file_id").orderBy(*_BLOCK_KEY)
    offsets_df = materialize(
        df.groupBy("file_id", *_BLOCK_KEY)
        .agg(F.sum("line_count").alias("lines"))
        .select(
            *_BLOCK_KEY, (F.sum("lines").over(window) - F.col("lines")).alias("_before")
        )
    )
    joined_df = df.join(broadcast_if_small(offsets_df), _BLOCK_KEY)
    return joined_df.withColumn("line_id", F.expr("_before + line_id")).select(
        df.columns
    )


def _merge_boundary_records(
    lines: DataFrame,
    headers: Sequence[Header],
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Resolve the lines that the scan left ambiguous, merging those that form multiline records."""
    spans_df = materialize(
        _find_unresolved_spans(lines, [header.width for header in headers]).selectExpr(
            "struct(*) AS _span",
            f"explode(sequence(first DIV {_JOIN_LINES}, last DIV {_JOIN_LINES})) AS _near",
        )
    )
    is_in_span = F.expr(
        f"_part = _span.part AND line_id DIV {_JOIN_LINES} = _near"
        " AND line_id BETWEEN _span.first AND _span.last"
    )
    line_struct = r"struct(line_id, record_text || if(_crlf AND line_id < _span.last, '\r', '') AS text)"
    merged_df = (
        lines.join(broadcast_if_small(spans_df), is_in_span)
        .groupBy("file_id", "_span")
        .agg(
            F.min("line_id").alias("line_id"),
            F.count("*").alias("line_count"),
            F.expr(
                rf"array_join(sort_array(collect_list({line_struct})).text, '\n') AS record_text"
            ),
        )
        .drop("_span")
    )
    unchanged_df = lines.join(broadcast_if_small(spans_df), is_in_span, "left_anti")
    return unchanged_df.unionByName(
        materialize(enrich(merged_df)), allowMissingColumns=True
    )


def _find_unresolved_spans(lines: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the `part`, `first` line and `last` line of each record among the unresolved lines."""
    unresolved_df = lines.where("_opens IS NOT NULL").selectExpr(
        *_BLOCK_KEY, "line_id", "binary(record_text) AS line"
    )
    transitions_df = _map_groups(
        unresolved_df,
        _BLOCK_KEY,
        lambda rows, part, block: [
            (part, block, *compute_transition(rows, widths[part]))
        ],
        "_part int, _block bigint, fields bigint, stays_open boolean, last bigint,"
        " after_closing array<array<bigint>>, otherwise array<array<bigint>>",
    )
    span_schema = "_part int, _block bigint, first bigint, last bigint"
    cross_split_df = materialize(
        _map_groups(
            transitions_df,
            ["_part"],
            partial(_find_cross_split_spans, widths=widths),
            span_schema,
        )
    )
    remaining_df = (
        unresolved_df.join(broadcast_if_small(cross_split_df), _BLOCK_KEY, "left")
        .where("last IS NULL OR line_id > last")
        .select(unresolved_df.columns)
    )
    within_split_df = _map_groups(
        remaining_df,
        _BLOCK_KEY,
        partial(_find_within_split_spans, widths=widths),
        span_schema,
    )
    return cross_split_df.union(within_split_df).selectExpr(
        "_part AS part", "first", "last"
    )


def _find_cross_split_spans(
    transitions: Iterable[tuple], part: int, widths: Sequence[int]
) -> Iterator[tuple]:
    """Yield the spans of a file's cross-split records, keyed by the split in which each ends."""
    candidates = []
    for block, *values in transitions:
        transition = ParseTransition(*values)
        first_line_id, candidates = transition.on(candidates, widths[part])
        if first_line_id is not None:
            yield part, block, first_line_id, transition.last


def _find_within_split_spans(
    lines: Iterable[tuple], part: int, block: int, widths: Sequence[int]
) -> Iterator[tuple]:
    # The scan has already stripped the trailing CR from these lines.
    tracker = OpenRecordTracker(widths[part], uses_crlf=False)
    for line_id, line in lines:
        if (first_line_id := tracker.feed(line_id, line)) is not None:
            yield part, block, first_line_id, line_id


def _map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Stream each group through `func(values, *key)`, sorted by the first column after the keys."""
    num_keys = len(keys)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield from func((row[num_keys:] for row in group), *key)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(apply_to_groups(batches), _BATCH_ROWS):
            yield pa.RecordBatch.from_pydict(
                dict(zip(arrow_schema.names, zip(*output_rows))), arrow_schema
            )

    sorted_df = df.repartition(*keys).sortWithinPartitions(df.columns[: num_keys + 1])
    return sorted_df.mapInArrow(map_partition, spark_schema)
