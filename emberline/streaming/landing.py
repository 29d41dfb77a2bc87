"""Landing zones for incoming files and the streaming queries that consume them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from emberline.functions.csv_text import is_well_quoted, split_fields
from emberline.functions.keys import all_not_null
from emberline.functions.text import to_ddl
from emberline.operators.cleaning import align_to_schema
from emberline.plans.load import FEED_ORDER, clean_extract
from emberline.schema import CORE_FIELDS, FIELD_NAMES, FIELD_TYPES
from emberline.session import is_local, temporary_settings
from emberline.sources.csv_records import STANDARD_CSV_OPTIONS, CsvText, read_csv_files
from emberline.sources.files import Location
from emberline.sources.scratch import materialize, scratch_scope

EXTRACT_TYPES = dict.fromkeys(("row_id", "drop_at", *FIELD_NAMES), "string")
CHANGE_TYPES = {
    "change_id": "bigint",
    "batch_at": "timestamp_ntz",
    **{name: FIELD_TYPES[name] for name in CORE_FIELDS},
}
_FILE_TYPES = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# Late rows are always processed, so state is never evicted. RocksDB lets it grow beyond memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Called with a micro-batch's DataFrame and batch ID.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Landing:
    """A folder of CSV files or Parquet change records, with the options for streaming from it.

    An extract's header is `row_id,drop_at` followed by the 66 fields. `CHANGE_TYPES` defines the
    schema of change records.

    By default, a job processes the available files and stops. Set `poll_every` to a trigger
    interval, such as "1 minute", to keep it running.
    """

    folder: Location
    files_per_batch: int | None = None
    poll_every: str | None = None

    def deliver_extracts(self, feed_df: DataFrame) -> None:
        """Append feed rows to the folder as new CSV files."""
        writer = align_to_schema(feed_df, EXTRACT_TYPES).write.options(
            **STANDARD_CSV_OPTIONS
        )
        writer.csv(self.folder.path, mode="append", header=True)

    def deliver_changes(self, changes_df: DataFrame) -> None:
        """Append typed change records to the folder as new Parquet files."""
        align_to_schema(changes_df, CHANGE_TYPES).write.parquet(
            self.folder.path, mode="append"
        )

    def changes(self) -> DataFrame:
        """Return a streaming DataFrame of typed change records."""
        return self._reader(CHANGE_TYPES).parquet(self.folder.pattern)

    def consume(
        self, stream_df: DataFrame, folder: Location, handler: BatchHandler
    ) -> None:
        """Call `handler` with the new or updated rows and the batch ID of each micro-batch.

        The checkpoint is stored under `folder`, next to the tables it belongs to. The last
        micro-batch is replayed after a crash, so `handler` must be idempotent. Each micro-batch is
        materialized, so reading it repeatedly does not recompute it.
        """
        self._run(
            stream_df, folder, lambda df, batch_id: handler(materialize(df), batch_id)
        )

    def consume_files(
        self, folder: Location, handler: Callable[[list[Location], int], None]
    ) -> None:
        """Like `consume`, but pass the locations of new files without reading their contents."""
        reader = self._reader(_FILE_TYPES)
        files_df = reader.load(
            self.folder.pattern, "binaryFile", recursiveFileLookup=True
        )

        def process_paths(paths_df: DataFrame, batch_id: int) -> None:
            handler(
                [
                    Location(folder.spark, path)
                    for (path,) in sorted(paths_df.collect())
                ],
                batch_id,
            )

        self._run(files_df.select("path"), folder, process_paths)

    def consume_extracts(
        self, folder: Location, fields: Sequence[str], handler: BatchHandler
    ) -> None:
        """Like `consume`, but pass the rows of new extracts, splitting large files across tasks.

        Each row has `row_id`, `drop_at`, `record_text` and the typed `fields`. An unexpected header
        or a malformed record fails the micro-batch.
        """

        def process_files(files: list[Location], batch_id: int) -> None:
            parse_fields = partial(_parse_typed_fields, fields=fields)
            csv = read_csv_files(
                folder.spark, {"extracts": files}, parse_fields, numbered=False
            )
            header = csv.files.collect()[0].header_text
            invalid_df = csv.lines.filter(
                F.lit(header != ",".join(EXTRACT_TYPES)) | ~F.col("is_sound")
            )
            if example := invalid_df.select("record_text").first():
                raise ValueError(
                    f"Not an extract: header {header!r}, record {example[0]!r}"
                )
            handler(
                csv.lines.select("row_id", "drop_at", "record_text", *fields), batch_id
            )

        self.consume_files(folder, process_files)

    def _run(
        self, stream_df: DataFrame, folder: Location, handler: BatchHandler
    ) -> None:
        spark = self.folder.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        with temporary_settings(spark, _get_stream_settings(spark)):
            query = writer.trigger(**trigger).start(
                checkpointLocation=(folder / "checkpoint").path
            )
        query.awaitTermination()

    def _reader(self, schema: dict[str, str]) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = self.folder.spark.readStream.schema(to_ddl(schema)).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader


def _parse_typed_fields(csv: CsvText, fields: Sequence[str]) -> DataFrame:
    cells = {name: F.get("cells", index) for index, name in enumerate(EXTRACT_TYPES)}
    record = F.col("record_text")
    is_well_formed = is_well_quoted(record) & (F.size("cells") <= len(EXTRACT_TYPES))
    return clean_extract(
        csv.lines.withColumn("cells", split_fields(record))
        .withColumn("row_id", cells["row_id"].try_cast("bigint"))
        .withColumn("drop_at", cells["drop_at"].try_cast("timestamp_ntz"))
        .withColumn("is_sound", is_well_formed & all_not_null(FEED_ORDER))
        .withColumns({name: cells[name] for name in fields})
        .drop("cells")
    )


def _get_stream_settings(spark: SparkSession) -> dict[str, object]:
    """Return the Spark settings for a stream, respecting existing state store configuration."""
    unset_keys = (name for name in STATE_SETTINGS if spark.conf.get(name, None) is None)
    settings = {name: STATE_SETTINGS[name] for name in unset_keys}
    if is_local(spark):
        # Each partition commits a state store per micro-batch, and Spark never coalesces them.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    return settings
