"""Models that predict response time and fire probability at dispatch.

Feature hashing avoids building a vocabulary and handles null and unseen values without special
cases. Each model is trained on alarms before a cutoff, saved, and then reloaded to score all
rows.
"""

from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.analytics.selections import (
    select_primary_incidents,
    is_fire,
    select_response_times,
)
from emberline.functions.times import timestamp_ntz_literal
from emberline.sources.files import Location
from emberline.sources.scratch import create_local_df

NUM_HASHED_FEATURES = 2**15

# Features are SQL expressions. Strings are treated as categorical and other types as numeric.
RESPONSE_FEATURES = {
    "hour": "string(hour(alarmdttm))",
    "station": "stationarea",
    "answered_by": "battalion",
    "district": "supervisordistrict",
    "property": "propertyuse",
}
FIRE_FEATURES = {
    "hour": "string(hour(alarmdttm))",
    "station": "stationarea",
    "property": "propertyuse",
    "suppression": "string(suppressionunits)",
    "medical": "string(emsunits)",
    # Log-scaled features extrapolate to unit counts that are too rare to learn as categories.
    "log_suppression": "sign(suppressionunits) * log1p(abs(double(suppressionunits)))",
    "log_medical": "sign(emsunits) * log1p(abs(double(emsunits)))",
}


def predict_response_times(
    raw: DataFrame, model_dir: Location, test_from: datetime
) -> DataFrame:
    """Return actual and predicted seconds from alarm to first arrival for each primary incident.

    The label is log-transformed so that a few very late arrivals do not inflate the predictions.
    """
    labeled_df = select_response_times(raw).withColumn("label", F.log1p("seconds"))
    estimator = LinearRegression(regParam=0.01, maxIter=15, tol=1e-4)
    scored_df = _fit_save_and_score(
        labeled_df, RESPONSE_FEATURES, estimator, model_dir, test_from
    )
    return scored_df.selectExpr(
        "incidentnumber",
        "is_test",
        "seconds AS actual_seconds",
        "greatest(expm1(prediction), 0) AS predicted_seconds",
    )


def predict_fires(
    raw: DataFrame, model_dir: Location, test_from: datetime
) -> DataFrame:
    """Predict the fire probability of each primary incident, even if its situation is unknown."""
    labeled_df = select_primary_incidents(raw, "alarmdttm").withColumn(
        "label", is_fire().cast("double")
    )
    estimator = LogisticRegression(
        regParam=0.005, maxIter=15, tol=1e-4, family="binomial"
    )
    scored_df = _fit_save_and_score(
        labeled_df, FIRE_FEATURES, estimator, model_dir, test_from
    )
    return scored_df.select(
        "incidentnumber",
        "is_test",
        is_fire().alias("is_fire"),
        vector_to_array("probability")[1].alias("fire_probability"),
    )


def _fit_save_and_score(
    df: DataFrame,
    features: dict[str, str],
    estimator: Estimator,
    model_dir: Location,
    test_from: datetime,
) -> DataFrame:
    feature_cols = {name: F.expr(sql_expr) for name, sql_expr in features.items()}
    df = df.withColumns(
        {
            **feature_cols,
            "is_test": F.col("alarmdttm") >= timestamp_ntz_literal(test_from),
        }
    )
    train_df = df.filter("NOT is_test AND label IS NOT NULL").select("label", *features)
    if train_df.isEmpty():
        # With no training data, fall back to a uniform prior so that every row still gets a score.
        prior_df = create_local_df(df.sparkSession, [(0.0,), (1.0,)], "label double")
        train_df = train_df.unionByName(prior_df, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(model_dir.path)
    return PipelineModel.load(model_dir.path).transform(df)
