"""Read and write Parquet folders bucketed by key, so that joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog. The folder is therefore registered as an external
table just long enough to write it or to plan a read; dropping the table leaves the files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.text import quoted
from emberline.sources.files import Location

# One task sorts a whole bucket, and wide rows take over ten times their Parquet size in memory.
BUCKET_BYTES = 16 * 2**20
# The upper bound matches Spark's default bucket limit.
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a table of `size` bytes is within the auto-broadcast join threshold."""
    return (
        size <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def get_bucket_count(spark: SparkSession, size: int) -> int:
    """Return the bucket count for a table of `size` bytes, or 0 if it would be broadcast."""
    if fits_broadcast(spark, size):
        return 0
    return min(max(ceil(size / BUCKET_BYTES), MIN_BUCKETS), MAX_BUCKETS)


def write_bucketed(
    rows: DataFrame,
    folder: Location,
    key: Sequence[str],
    num_buckets: int,
    sort_by: Sequence[str],
) -> None:
    """Write rows already partitioned by bucket to an empty folder, one file per bucket."""
    writer = rows.write.bucketBy(num_buckets, *key).sortBy(*sort_by)
    with _temp_catalog_table(folder.spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder.uri)


def read_bucketed(
    folder: Location, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a folder written by `write_bucketed` as a bucketed table."""
    with _temp_catalog_table(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({', '.join(map(quoted, key))}) INTO {num_buckets} BUCKETS"
            f" LOCATION {folder.uri!r}"
        )
        return folder.spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"emberline_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
