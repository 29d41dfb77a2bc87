"""Readers for the tables in a data folder, and helpers that compact wide query results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.text import name_value_pairs
from emberline.plans.models import Star
from emberline.plans.warehouse import Warehouse
from emberline.schema import CORE_FIELDS, FIELD_NAMES, LOADED_AT
from emberline.session import disable_union_output_partitioning
from emberline.sources.csv_records import CsvText
from emberline.sources.files import Location
from emberline.sources.scratch import scratch_folder

ARCHIVE_PREFIX = "archive_"


class Dataset:
    """A folder with one Parquet file or folder, `<name>.parquet`, for each table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        disable_union_output_partitioning(spark)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name).pattern)

    def store(self) -> DataFrame:
        """Read the snapshot of the raw table as of the last load."""
        return self.table("incident_store")

    def feed(self) -> DataFrame:
        """Read the all-string rows of the daily extracts received since the last load."""
        return self.table("incident_feed")

    def changes(self) -> DataFrame:
        """Read the typed change records pending upsert."""
        return self.table("incident_changes")

    def deliveries(self) -> CsvText:
        """Read the archived CSV files as headers and unparsed records."""
        return CsvText(self.table("csv_files"), self.table("csv_lines"))

    def archive(self, name: str) -> DataFrame:
        """Read an archived star schema table, named as in `Star` and restored without constraints."""
        return self.table(ARCHIVE_PREFIX + name)

    def archived_star(self) -> dict[str, DataFrame]:
        """Read all four archived star schema tables, keyed by full table name."""
        return {ARCHIVE_PREFIX + name: self.archive(name) for name in Star._fields}

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))

    def warehouse(self) -> Warehouse:
        """Create a warehouse with its raw table seeded from the store, leaving the store unmodified."""
        warehouse = self.empty_warehouse()
        warehouse.raw.adopt(self.location("incident_store"))
        return warehouse


def collapse_sparse_fields(
    df: DataFrame,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Select the core fields and collapse the 44 sparse fields into `other_fields`."""
    other_fields = name_value_pairs(set(FIELD_NAMES) - set(CORE_FIELDS))
    return df.select(
        *before, *CORE_FIELDS, *after, other_fields.alias("other_fields"), *last
    )


def raw_rows(warehouse: Warehouse) -> DataFrame:
    """Read the raw table through a new `Warehouse` instance and collapse its sparse fields."""
    return collapse_sparse_fields(
        Warehouse(warehouse.spark, warehouse.folder).raw.read(), after=[LOADED_AT]
    )
