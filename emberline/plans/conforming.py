"""A star schema that conforms all spellings of a battalion or district to one member and key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.keys import surrogate_key
from emberline.functions.text import normalize_spelling
from emberline.operators.checks import ValidationResult
from emberline.operators.profiling import value_counts
from emberline.operators.skew import broadcast_if_small
from emberline.plans import models
from emberline.plans.transform import StoredStar
from emberline.sources.files import Location
from emberline.sources.tables import Table

CONFORMED_COLUMNS = ("district_name", "battalion_name")


class ConformedStar:
    """A star schema and a `spellings` table mapping each spelling to its `member` and key."""

    def __init__(self, directory: Location):
        self.star = StoredStar(directory)
        self.spellings = Table(directory / "spellings", [["column_name", "spelling"]])

    def build(self, raw: DataFrame) -> ValidationResult:
        """Rebuild all tables from the raw table, which is not modified, and validate the result."""
        staging_df = models.raw_to_staging(raw)
        self.spellings.replace(build_spelling_map(staging_df))
        for name in CONFORMED_COLUMNS:
            mapping_df = self.spellings.read().filter(F.col("column_name") == name)
            lookup_df = broadcast_if_small(
                mapping_df.select(F.col("spelling").alias(name), "member")
            )
            joined_df = staging_df.join(lookup_df, name, "left")
            staging_df = joined_df.drop(name).withColumnRenamed("member", name)
        self.star.replace(staging_df)
        return self.star.check()


def build_spelling_map(staging_df: DataFrame) -> DataFrame:
    """Map each spelling to its canonical dimension member.

    Among spellings that normalize to the same value, the most frequent one is canonical. Ties go
    to the one that sorts first.
    """
    variants_window = Window.partitionBy("column_name", _folded(F.col("value")))
    member = F.min(F.struct(-F.col("rows"), "value")).over(variants_window)["value"]
    return (
        value_counts(staging_df, CONFORMED_COLUMNS)
        .select(
            "column_name",
            F.col("value").alias("spelling"),
            "rows",
            member.alias("member"),
        )
        .withColumn("member_key", surrogate_key(F.col("member")))
    )


def _folded(spelling: Column) -> Column:
    """Apply `normalize_spelling` and strip leading zeros from all-digit values."""
    return F.regexp_replace(normalize_spelling(spelling), r"\A(?=\d++\z)0+(?=\d)", "")
