"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.session import is_local, temporary_settings
from emberline.sources.files import NO_SUCCESS_MARKER, Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without concurrent writers, a task sorts its rows by partition value, even if all share one value.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}

_current_scope: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is not None:
        return Location(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_folder(spark)


@cache
def _get_local_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(Location(spark, tempfile.gettempdir()), "emberline")
    folder.remove_at_exit()
    return folder


def scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a folder in shared storage that is deleted when its scope or the application exits."""
    scope = _current_scope.get()
    folder = OwnedFolder(scope or get_shared_folder(spark), label)
    if scope is None:
        folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames backed by them become unusable."""
    folder = scratch_folder(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write rows to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for choosing a join strategy. Downstream steps also benefit from column pruning.
    """
    folder = scratch_folder(rows.sparkSession, "step")
    writer = rows.write.options(**NO_SUCCESS_MARKER)
    with (
        temporary_settings(folder.spark, _CONCURRENT_WRITER_SETTINGS)
        if partition_by
        else nullcontext()
    ):
        writer.parquet(folder.path, mode="append", partitionBy=partition_by)
    return folder.spark.read.schema(rows.schema).parquet(folder.pattern)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. It has a known size and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
