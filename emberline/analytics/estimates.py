"""Approximate aggregates with known error bounds, cheap enough to refresh after every load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.analytics.selections import select_response_times
from emberline.functions.keys import all_not_null

PERCENTILES = (50, 90, 99)


def address_sketches(raw: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of addresses per district and year.

    At the default precision a sketch takes at most 16 KB and has a standard error under 1%.
    """
    # Hash the address first because hll_sketch_agg ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("address"), precision_bits)
    return (
        raw.filter(all_not_null(["incidentdate", "supervisordistrict", "address"]))
        .withColumnRenamed("supervisordistrict", "district_name")
        .groupBy("district_name", F.year("incidentdate").alias("year"))
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )


def estimate_distinct_addresses(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct addresses per district and year, with all subtotals."""
    return sketches_df.cube("district_name", "year").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
    )


def estimate_response_quantiles(raw: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate response time percentiles per station. The overall row has a null station."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    return (
        select_response_times(raw, "stationarea")
        .rollup("stationarea")
        .agg(
            F.count("*").alias("incidents"),
            F.percentile_approx("seconds", probabilities, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "stationarea",
            "incidents",
            *(
                f"quantiles[{i}] AS p{percent}_seconds"
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )
