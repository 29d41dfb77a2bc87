"""Approximate and machine learning queries: sketches, models and forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.analytics import estimates
from emberline.learning import dispatch, districts, forecast, outliers, placement
from emberline.operators.sketches import KeyBloomFilter, frequent_values
from emberline.queries.dataset import Dataset
from emberline.schema import RAW_KEY
from emberline.sources.scratch import scratch_folder
from emberline.sources.tables import Table

# Models are trained on incidents before this timestamp and tested on the rest.
TEST_SPLIT_START = datetime(2025, 1, 1)


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per district and year, with subtotals, from stored sketches."""
    sketch_table = Table(scratch_folder(spark, "address-sketches"))
    sketch_table.replace(estimates.address_sketches(Dataset(spark, data_dir).store()))
    return estimates.estimate_distinct_addresses(sketch_table.read())


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile response times, per station and overall."""
    return estimates.estimate_response_quantiles(Dataset(spark, data_dir).store())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses, points and areas that occur in at least 1% of the stored rows."""
    columns = ["address", "point", "box", "stationarea", "zipcode"]
    return frequent_values(Dataset(spark, data_dir).store(), columns)


def approx_known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each changed key as `maybe_stored` or a definite insert using a Bloom filter."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = KeyBloomFilter(Table(scratch_folder(spark, "key-filter")), RAW_KEY)
    bloom_filter.build(dataset.store())
    keys_df = (
        dataset.changes()
        .groupBy(*RAW_KEY)
        .agg(F.count_distinct("change_id").alias("deliveries"))
    )
    return bloom_filter.probe(keys_df, "maybe_stored")


def standby_post_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twelve standby posts to minimise the distance from past incidents to the nearest post."""
    return placement.place_posts(Dataset(spark, data_dir).store())


def response_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dispatch's actual response time and the prediction from alarm-time features."""
    model_dir = scratch_folder(spark, "models") / "response-time"
    return dispatch.predict_response_times(
        Dataset(spark, data_dir).store(), model_dir, TEST_SPLIT_START
    )


def fire_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each incident is a real fire from its dispatch features."""
    model_dir = scratch_folder(spark, "models") / "fire"
    return dispatch.predict_fires(
        Dataset(spark, data_dir).store(), model_dir, TEST_SPLIT_START
    )


def district_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the district from coordinates for rows that lack one and for test-split rows."""
    return districts.impute_districts(
        Dataset(spark, data_dir).store(), TEST_SPLIT_START.date()
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily incident counts per battalion for the latest half year."""
    return forecast.backtest_demand(Dataset(spark, data_dir).store())


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all records by outlier score on units, duration and loss relative to their situation."""
    return outliers.score_records(Dataset(spark, data_dir).store())
