"""The transform job, which keeps the stored star schema in sync with the raw table."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators import checks
from emberline.operators.marks import filter_since
from emberline.operators.merge import replace_by_key
from emberline.operators.skew import semi_join, anti_join
from emberline.plans import models
from emberline.schema import FACT_KEY
from emberline.session import run_in_parallel
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import KeyedTable, PartitionedTable, Table


@dataclass(frozen=True)
class StarOptions:
    """Star schema build options. The defaults match the conventions of existing warehouses.

    `lookback_days` starts an incremental run that many days before the fact's latest date.
    `real_weekdays` sets `is_weekday` to false on weekends.
    """

    lookback_days: int = 0
    real_weekdays: bool = False


DEFAULT_STAR_OPTIONS = StarOptions()


class StoredDimensions:
    """The three dimension tables in a folder. Each enforces unique keys and members."""

    def __init__(self, folder: Location, real_weekdays: bool = False):
        self.spark = folder.spark
        self.real_weekdays = real_weekdays
        self.time = Table(folder / "dim_time", [["time_key"], ["date_day"]])
        self.district = Table(
            folder / "dim_district", [["district_key"], ["district_name"]]
        )
        self.battalion = Table(
            folder / "dim_battalion", [["battalion_key"], ["battalion_name"]]
        )
        self._tables = (self.time, self.district, self.battalion)

    def read(self) -> models.Dimensions:
        return models.Dimensions(*(table.read() for table in self._tables))

    def rebuild(self, staging_df: DataFrame) -> None:
        """Overwrite the dimension tables with the members found in `staging_df`."""
        self._replace(models.build_dimensions(staging_df, self.real_weekdays))

    def extend(self, staging_df: DataFrame) -> None:
        """Upsert the members in `staging_df`, keeping existing ones so no fact row is orphaned."""
        incoming_dimensions = models.build_dimensions(staging_df, self.real_weekdays)
        merged_dimensions = (
            replace_by_key(table.read(), df, table.unique[0]) if table.exists() else df
            for table, df in zip(self._tables, incoming_dimensions)
        )
        self._replace(models.Dimensions(*merged_dimensions))

    def _replace(self, dimensions: models.Dimensions) -> None:
        writes = (
            partial(table.replace, df) for table, df in zip(self._tables, dimensions)
        )
        run_in_parallel(self.spark, writes)


class StoredStar:
    """A star schema stored in a folder: three dimensions and a fact table upserted by key."""

    def __init__(self, folder: Location, options: StarOptions = DEFAULT_STAR_OPTIONS):
        self.lookback = timedelta(options.lookback_days)
        self.dimensions = StoredDimensions(folder, options.real_weekdays)
        self.fact = KeyedTable(folder / "fact", FACT_KEY, sort_by=["incident_date"])

    def read(self) -> models.Star:
        return models.Star(self.fact.read(), *self.dimensions.read())

    def build(self, raw: DataFrame, full_refresh: bool = False) -> None:
        """Rebuild the dimensions and incrementally refresh the fact from its latest date onward.

        A missing or empty fact table is built in full. Otherwise, corrections to incidents before
        that date minus the lookback are not applied until a `full_refresh` or a `backfill`.
        """
        staging_df = models.build_staging_model(models.publish_base_view(raw))
        if full_refresh:
            self.replace(staging_df)
            return
        tasks = [
            partial(self.fact.greatest, "incident_date"),
            partial(self.dimensions.rebuild, staging_df),
        ]
        latest_date, _ = run_in_parallel(raw.sparkSession, tasks)
        recent_df = filter_since(
            staging_df, "incident_date", latest_date and latest_date - self.lookback
        )
        write_fact = self.fact.upsert if latest_date else self.fact.replace
        write_fact(models.build_fact(recent_df, self.dimensions.read()))

    def replace(self, staging_df: DataFrame) -> None:
        """Rebuild all four tables from `staging_df`."""
        self.dimensions.rebuild(staging_df)
        self.fact.replace(models.build_fact(staging_df, self.dimensions.read()))

    def backfill(self, raw: DataFrame, start_date: date, end_date: date) -> None:
        """Recompute the keys whose stored or current incident date is in the inclusive range."""
        staging_df = models.raw_to_staging(raw)
        in_range = F.col("incident_date").between(start_date, end_date)
        stored_keys_df = self.fact.read().filter(in_range).select(FACT_KEY)
        scope = materialize(
            staging_df.filter(in_range).select(FACT_KEY).union(stored_keys_df)
        )
        self.refresh_keys(materialize(semi_join(staging_df, scope, FACT_KEY)), scope)

    def refresh_keys(self, staging_df: DataFrame, scope: DataFrame) -> None:
        """Upsert the fact row for each key in `scope`, or delete it if `staging_df` yields none.

        New dimension members are written first to preserve referential integrity throughout.
        """
        self.dimensions.extend(staging_df)
        self.fact.upsert(models.build_fact(staging_df, self.dimensions.read()), scope)

    def check(self) -> checks.ValidationResult:
        """Run the star schema's 18 data quality checks on the stored tables."""
        return checks.to_validation_result(
            checks.summarize_checks(models.build_star_checks(), self.read()._asdict())
        )


class YearPartitionedStar:
    """A star schema whose fact table is partitioned by year and updated for every changed key."""

    YEAR = "incident_year"

    def __init__(self, folder: Location):
        self.dimensions = StoredDimensions(folder)
        self.fact = PartitionedTable(folder / "fact_by_year", self.YEAR, [FACT_KEY])

    def build(self, raw: DataFrame) -> None:
        """Build all tables from the raw table."""
        staging_df = models.raw_to_staging(raw)
        self.dimensions.rebuild(staging_df)
        self.fact.replace(self._fact_of(staging_df))

    def merge(self, changed_df: DataFrame) -> None:
        """Merge the current raw rows for changed keys, rewriting only the affected year partitions."""
        staging_df = materialize(models.raw_to_staging(changed_df))
        self.dimensions.extend(staging_df)
        new_fact_df = self._fact_of(staging_df)
        old_fact_df = semi_join(self.fact.read(), staging_df, FACT_KEY)
        affected_years_df = (
            new_fact_df.select(self.YEAR)
            .union(old_fact_df.select(self.YEAR))
            .distinct()
        )
        years = [year for (year,) in affected_years_df.collect()]
        if years:
            unchanged_df = anti_join(
                self.fact.read_partitions(years), staging_df, FACT_KEY
            )
            self.fact.replace_partitions(years, unchanged_df.unionByName(new_fact_df))

    def _fact_of(self, staging_df: DataFrame) -> DataFrame:
        fact_df = models.build_fact(staging_df, self.dimensions.read())
        return fact_df.withColumn(self.YEAR, F.year("incident_date"))


def build_star(
    raw: DataFrame, folder: str, full_refresh: bool = False
) -> checks.ValidationResult:
    """Build or update the star in `folder` and validate it. Failed checks do not roll it back."""
    star = StoredStar(Location(raw.sparkSession, folder))
    star.build(raw, full_refresh)
    return star.check()
