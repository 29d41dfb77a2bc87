"""Migrate an archived star schema to the current surrogate keys and merge it with current data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.operators.checks import ValidationResult
from emberline.operators.skew import broadcast_if_small, with_group_totals
from emberline.plans import models
from emberline.plans.transform import StoredStar
from emberline.schema import FACT_KEY
from emberline.session import run_in_parallel
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import Table

# The (surrogate key, member) columns of each dimension, used to resolve the fact's foreign keys.
_DIMENSION_COLUMNS = (
    ("time_key", "date_day"),
    ("district_key", "district_name"),
    ("battalion_key", "battalion_name"),
)
_MEMBER_COLUMNS = [member for _, member in _DIMENSION_COLUMNS]


class MergedStar:
    """A `star` with fact rows tagged by `origin`, plus a `quarantine` table of rejected rows."""

    def __init__(self, folder: Location):
        self.star = StoredStar(folder)
        self.quarantine = Table(folder / "quarantine")

    def build(self, raw: DataFrame, archive: models.Star) -> ValidationResult:
        """Rebuild all tables from the raw table and the archived star, then validate the result."""
        staging_df = models.raw_to_staging(raw)
        current_df = staging_df.filter(all_not_null(models.MEMBER_COLUMNS))
        validated_df = materialize(
            validate_archive(archive, current_df.select(FACT_KEY))
        )
        accepted_df = validated_df.filter("reason IS NULL")
        archive_staging_df = _to_staging(
            accepted_df.drop("incident_date", *models.DIMENSION_KEYS)
        )
        members_df = staging_df.select(models.MEMBER_COLUMNS)
        for dimension_df, member_col in zip(archive[1:], _MEMBER_COLUMNS):
            members_df = members_df.unionByName(
                _to_staging(dimension_df.select(member_col)), allowMissingColumns=True
            )
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            *archive.fact.columns, "reason"
        )
        tasks = [
            partial(self.star.dimensions.rebuild, members_df),
            partial(self.quarantine.replace, rejected_df),
        ]
        run_in_parallel(raw.sparkSession, tasks)
        dimensions = self.star.dimensions.read()
        current_fact_df = models.build_fact(current_df, dimensions).withColumn(
            "origin", F.lit("current")
        )
        archive_fact_df = models.build_fact(archive_staging_df, dimensions).withColumn(
            "origin", F.lit("archive")
        )
        self.star.fact.replace(current_fact_df.unionByName(archive_fact_df))
        return self.star.check()


def validate_archive(archive: models.Star, existing_keys: DataFrame) -> DataFrame:
    """Return distinct archived fact rows with their dimension members and any rejection `reason`."""
    fact_df = archive.fact.distinct()
    for dimension_df, key, columns in zip(
        archive[1:], models.DIMENSION_KEYS, _DIMENSION_COLUMNS
    ):
        fact_df = fact_df.join(
            broadcast_if_small(_get_unambiguous_keys(dimension_df, *columns, key)),
            key,
            "left",
        )
    missing_key_reason = F.when(~all_not_null(FACT_KEY), "missing_key")
    invalid_reason = missing_key_reason.when(
        ~all_not_null(_MEMBER_COLUMNS), "unresolved"
    )
    fact_df = materialize(fact_df.withColumn("reason", invalid_reason))

    # Wrap the update time in a struct so that nulls sort first and compare equal to each other.
    updated_at = F.struct("data_as_of_dttm")
    valid_df = with_group_totals(
        fact_df.filter("reason IS NULL"), FACT_KEY, {"newest": (F.max, updated_at)}
    )
    is_latest = updated_at == F.col("newest")
    ranked_df = with_group_totals(
        valid_df, FACT_KEY, {"rivals": (F.sum, is_latest.cast("int"))}
    )
    conflict_reason = (
        F.when(F.col("is_taken"), "key_in_current_fact")
        .when(~is_latest, "superseded")
        .when(F.col("rivals") > 1, "tied_versions")
    )
    return (
        ranked_df.join(
            existing_keys.withColumn("is_taken", F.lit(True)), FACT_KEY, "left"
        )
        .withColumn("reason", conflict_reason)
        .select(fact_df.columns)
        .union(fact_df.filter("reason IS NOT NULL"))
    )


def _get_unambiguous_keys(
    dimension_df: DataFrame, key_col: str, member_col: str, foreign_key: str
) -> DataFrame:
    """Return the surrogate keys that map to exactly one dimension member."""
    return (
        dimension_df.groupBy(F.col(key_col).alias(foreign_key))
        .agg(
            F.when(F.min(member_col) == F.max(member_col), F.min(member_col)).alias(
                member_col
            )
        )
        .dropna()
    )


def _to_staging(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("date_day", "incident_date")
