"""Data profiling to find quality issues that the declared checks do not cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import normalize_spelling, quoted
from emberline.operators.skew import with_group_totals
from emberline.sources.scratch import create_local_df, materialize


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the `rows` for each column's non-null `value`, cast to string, in a single scan."""
    strings_df = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    return (
        strings_df.unpivot([], None, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, top value count and max length."""
    total_rows = df.count()
    schema_df = create_local_df(
        df.sparkSession, df.dtypes, "column_name string, type string"
    )
    stats_df = (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("filled"),
            F.count("*").alias("values"),
            F.max("rows").alias("commonest"),
            F.max(F.length("value")).alias("longest"),
        )
    )
    return schema_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        f"{total_rows}L AS total_rows",
        f"{total_rows}L - coalesce(filled, 0) AS null_rows",
        "coalesce(values, 0) AS distinct_values",
        "coalesce(commonest, 0) AS top_value_rows",
        "if(type = 'string', longest, NULL) AS max_length",
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values differing from a more frequent one only in case, spacing, punctuation or form."""
    counts_df = value_counts(df, columns)
    normalized_df = materialize(
        counts_df.withColumn("folded", normalize_spelling(F.col("value")))
    )
    most_frequent_agg = {"best": (F.min, F.expr("struct(-rows AS rank, value)"))}
    return (
        with_group_totals(normalized_df, ["column_name", "folded"], most_frequent_agg)
        .filter("value != best.value")
        .selectExpr(
            "column_name",
            "value AS variant",
            "best.value AS preferred",
            "rows AS variant_rows",
            "-best.rank AS preferred_rows",
        )
    )
