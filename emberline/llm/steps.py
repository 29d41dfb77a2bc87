"""Helpers for materializing per-document operator decisions and joining them to the documents."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.session import temporary_settings, disable_union_output_partitioning
from emberline.sources.scratch import scratch_folder, scratch_scope

BROADCAST_BYTES = 16 * 2**20

# A step's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run eagerly, keeping only its result as Parquet in shared scratch space."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        disable_union_output_partitioning(spark)
        folder = scratch_folder(spark, "result")
        with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = job(df, *args, **kwargs)
            result.write.parquet(folder.path, mode="append")
        return spark.read.schema(result.schema).parquet(folder.pattern)

    return wrapper


def broadcast_if_fits(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size fits `BROADCAST_BYTES`.

    `extra_bytes` is the per-row size of strings and arrays. Larger tables fall back to a shuffle
    join, where adaptive query execution splits skewed keys.
    """
    estimated_bytes = df.select(
        F.sum(F.lit(8 + 8 * len(df.columns)) + extra_bytes)
    ).first()[0]
    return F.broadcast(df) if (estimated_bytes or 0) <= BROADCAST_BYTES else df


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing:
        name += "_"
    return name


def join_decisions(docs: DataFrame, decisions: DataFrame) -> tuple[DataFrame, str]:
    """Left join `decisions` on `doc_id` as one struct column, returning the result and its name.

    The struct column is null for documents with no matching decision.
    """
    decision_col = unique_column_name(docs)
    packed = decisions.select(F.struct(*decisions.columns).alias(decision_col))
    return (
        docs.join(
            packed, F.col("doc_id").eqNullSafe(F.col(decision_col)["doc_id"]), "left"
        ),
        decision_col,
    )


def select_docs_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `text`, `doc_id` and any extra columns from rows with a non-null `doc_id`."""
    selected = docs.select(
        "text", F.col("doc_id").cast("long").alias("doc_id"), *extra_cols
    )
    return selected.filter("doc_id IS NOT NULL")


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's row filtering and `text` changes, leaving all other columns unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("original"))
    updated = F.col("original").withField("text", F.col("text"))
    return operator(packed).select(updated.alias("row")).select("row.*")
