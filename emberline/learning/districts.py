"""Impute missing districts from coordinates, to recover rows that the fact table would drop.

The model is a multi-resolution grid that stores the most frequent district in each cell. Each
point takes the district of the finest enclosing cell that has training rows. This approximates a
nearest-neighbor vote but needs only an aggregation and an equi-join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.analytics.selections import select_geolocated
from emberline.operators.skew import broadcast_if_small
from emberline.schema import RAW_KEY
from emberline.sources.scratch import materialize

# Sizes range from about 50 meters to a single global cell, so every point gets a prediction.
CELL_SIZES_DEGREES = (0.0005, 0.002, 0.004, 0.008, 0.016, 0.064, 1.024, 1000.0)

_POSITION_COLUMNS = ["lon", "lat"]
_CELL_KEY = ["degrees", "cell_x", "cell_y"]


def fit_districts(train_df: DataFrame) -> DataFrame:
    """Return the most frequent `supervisordistrict` per cell, given rows with `lon` and `lat`."""
    return (
        _explode_grid_cells(
            train_df.groupBy(*_POSITION_COLUMNS, "supervisordistrict").count()
        )
        .groupBy(*_CELL_KEY, "supervisordistrict")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*_CELL_KEY)
        .agg(
            F.expr(
                "min_by(supervisordistrict, struct(-votes, supervisordistrict)) AS district"
            )
        )
    )


def predict_districts(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_district`, computed once per distinct coordinate pair."""
    predictions_df = materialize(
        _explode_grid_cells(df.select(_POSITION_COLUMNS).distinct())
        .join(broadcast_if_small(model), _CELL_KEY)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min_by("district", "degrees").alias("predicted_district"))
    )
    return df.join(broadcast_if_small(predictions_df), _POSITION_COLUMNS, "left")


def impute_districts(raw: DataFrame, test_from: date) -> DataFrame:
    """Predict the district of rows that lack one (`fill`) and of held-out recent rows (`test`)."""
    row_role = (
        F.when(F.isnull("supervisordistrict"), "fill")
        .when(F.col("incidentdate") >= test_from, "test")
        .otherwise("train")
    )
    geolocated_df = select_geolocated(raw).withColumn("row_role", row_role)
    model = materialize(fit_districts(geolocated_df.filter("row_role = 'train'")))
    predicted_df = predict_districts(geolocated_df.filter("row_role != 'train'"), model)
    return predicted_df.select(
        *RAW_KEY, "row_role", "supervisordistrict", "predicted_district"
    )


def _explode_grid_cells(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "degrees", F.explode(F.lit(list(CELL_SIZES_DEGREES)))
    ).selectExpr(
        "*",
        "floor((lon + 180) / degrees) AS cell_x",
        "floor((lat + 90) / degrees) AS cell_y",
    )
