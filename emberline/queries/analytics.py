"""Analytical queries over the stored incidents."""

from pyspark.sql import DataFrame, SparkSession

from emberline.analytics import (
    duplicates,
    hotspots,
    neighbours,
    series,
    summaries,
    workload,
)
from emberline.queries.dataset import Dataset
from emberline.sources.scratch import scratch_folder
from emberline.sources.tables import Table


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per incident, since the standard reports count exposures."""
    return summaries.incident_rollup(Dataset(spark, data_dir).store())


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard cube of measures by year, district and battalion."""
    cube_table = Table(scratch_folder(spark, "cube"))
    cube_table.replace(summaries.incident_cube(Dataset(spark, data_dir).store()))
    return cube_table.read()


def top_situations_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent situations per district and year."""
    return summaries.top_situations(Dataset(spark, data_dir).store())


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and 90th-percentile response times per battalion and year."""
    return summaries.response_time_percentiles(Dataset(spark, data_dir).store())


def losses_by_property_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fire losses and casualties by property use and detector presence."""
    return summaries.losses_by_property_use(Dataset(spark, data_dir).store())


def ignition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of fire origin, cause, heat source and material."""
    return summaries.ignition_patterns(Dataset(spark, data_dir).store())


def calendar_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series that exposes days with no loaded records."""
    return series.build_daily_series(Dataset(spark, data_dir).store())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts per district, with year-to-date totals and year-over-year growth."""
    return series.monthly_trend(Dataset(spark, data_dir).store())


def daily_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a battalion's record count far exceeds its trailing four-week baseline."""
    return series.detect_daily_surges(Dataset(spark, data_dir).store())


def units_committed_at_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the battalion's open incidents and committed units at each incident's alarm time."""
    return workload.units_committed_at_alarm(Dataset(spark, data_dir).store())


def repeat_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior calls to each incident's address over 30-day and 365-day lookback windows."""
    return workload.repeat_address_history(Dataset(spark, data_dir).store())


def unit_time_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate committed unit time by battalion, day of week and hour."""
    return workload.unit_time_by_weekday_hour(Dataset(spark, data_dir).store())


def nearby_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: incidents within 200 metres and 30 minutes of an earlier one."""
    return neighbours.find_nearby_incidents(Dataset(spark, data_dir).store())


def linked_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incident numbers that refer to the same event."""
    return duplicates.group_linked_incidents(Dataset(spark, data_dir).store())


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exposures and duplicate reports inflate the yearly counts."""
    return duplicates.count_events_per_year(Dataset(spark, data_dir).store())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the high-density cells of a 0.002-degree grid into hotspot regions."""
    return hotspots.hotspot_regions(Dataset(spark, data_dir).store())
