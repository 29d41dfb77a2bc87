"""Audits of rows excluded from the star schema and of incremental fact drift from the raw table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.operators.marks import filter_since, get_watermark
from emberline.operators.merge import (
    differing_fields,
    deduplicate_latest,
    replace_by_key,
    upsert_by_key,
)
from emberline.operators.profiling import value_counts
from emberline.operators.skew import semi_join, anti_join
from emberline.plans.load import get_latest_changes, get_supplied_fields
from emberline.plans.models import RAW_MEMBER_COLUMNS, compute_star
from emberline.schema import CORE_FIELDS, FACT_KEY, RAW_KEY
from emberline.sources.scratch import create_local_df, materialize

DIMENSION_NAMES = ("time", "district", "battalion")


def apply_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the raw rows with the changes upserted, limited to the fields the changes supply."""
    fields = get_supplied_fields(changes)
    return upsert_by_key(
        raw.select(fields), get_latest_changes(changes).select(fields), RAW_KEY
    )


def get_latest_fact_date(raw: DataFrame) -> date | None:
    """Return the incremental watermark: the latest date among rows that qualify for the fact."""
    return get_watermark(raw.filter(all_not_null(RAW_MEMBER_COLUMNS)), "incidentdate")


def compute_drift_after_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the fact drift left after one incremental run. Only changed keys can drift."""
    old_df, rebuilt_df = _get_facts_for_changed_keys(raw, changes)
    refreshed_df = filter_since(rebuilt_df, "incident_date", get_latest_fact_date(raw))
    return find_fact_drift(
        anti_join(old_df, refreshed_df, FACT_KEY),
        anti_join(rebuilt_df, refreshed_df, FACT_KEY),
    )


def _get_facts_for_changed_keys(
    raw: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the fact rows for the changed keys, before the changes and after a full rebuild."""
    before_df = materialize(semi_join(raw.select(*CORE_FIELDS), changes, RAW_KEY))
    return (
        compute_star(before_df).fact,
        compute_star(materialize(get_latest_changes(changes))).fact,
    )


def find_fact_drift(incremental_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the keys that are missing, extra or stale in a fact compared with a full rebuild."""
    columns = [name for name in incremental_df.columns if name not in FACT_KEY]
    unmatched_status = F.when(F.isnull("kept"), "missing").when(
        F.isnull("rebuilt"), "extra"
    )
    changed_columns = F.when(
        unmatched_status.isNull(), differing_fields("kept", "rebuilt", columns)
    )
    return (
        incremental_df.select(*FACT_KEY, F.struct(*columns).alias("kept"))
        .join(
            rebuilt_df.select(*FACT_KEY, F.struct(*columns).alias("rebuilt")),
            FACT_KEY,
            "full",
        )
        .filter("NOT kept <=> rebuilt")
        .select(
            *FACT_KEY,
            unmatched_status.otherwise("stale").alias("drift"),
            changed_columns.otherwise(F.array()).alias("changed_columns"),
            F.col("kept.incident_date").alias("incremental_date"),
            F.col("rebuilt.incident_date").alias("full_date"),
        )
    )


def compute_lookback_coverage(
    raw: DataFrame,
    changes: DataFrame,
    choices: Sequence[int] = (0, 7, 30, 90, 365, 1095),
) -> DataFrame:
    """Count the fact rows recomputed and the changed keys caught or missed per lookback window.

    A key counts as changed if its fact row differs from a full rebuild. Keys that no longer qualify
    for the fact are always missed. Rows are aggregated by age before `choices` is exploded.
    """
    latest_date = get_latest_fact_date(raw)

    def compute_age(df: DataFrame, date_col: str, is_change: bool) -> DataFrame:
        age = F.datediff(F.lit(latest_date), date_col) if latest_date else F.lit(0)
        return df.select(age.alias("age"), F.lit(is_change).alias("is_change"))

    qualifying_df = apply_changes(raw, changes).filter(all_not_null(RAW_MEMBER_COLUMNS))
    row_ages_df = compute_age(qualifying_df, "incidentdate", False)
    change_ages_df = compute_age(
        find_fact_drift(*_get_facts_for_changed_keys(raw, changes)), "full_date", True
    )
    # A zero-count row keeps every lookback window in the result when no row qualifies.
    placeholder_df = create_local_df(
        raw.sparkSession, [(0, False, 0)], "age int, is_change boolean, count long"
    )
    return (
        row_ages_df.union(change_ages_df)
        .groupBy("age", "is_change")
        .count()
        .union(placeholder_df)
        .withColumn("lookback_days", F.explode(F.lit(list(choices))))
        .withColumn("in_reach", F.expr("age IS NOT NULL AND age <= lookback_days"))
        .groupBy("lookback_days")
        .agg(
            F.expr("sum(if(in_reach AND NOT is_change, count, 0)) AS rows_recomputed"),
            F.expr("sum(if(in_reach AND is_change, count, 0)) AS changes_caught"),
            F.expr("sum(if(is_change AND NOT in_reach, count, 0)) AS changes_missed"),
        )
    )


def find_member_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return dimension members that a rebuild adds or removes, given raw rows before and after a load.

    `fact_rows` counts the rows of the incrementally refreshed fact that reference the member. For
    a removed member, those rows are orphaned.
    """
    has_all_members = all_not_null(RAW_MEMBER_COLUMNS)
    old_df, new_df = (
        df.select(*RAW_KEY, *RAW_MEMBER_COLUMNS) for df in (before_df, after_df)
    )
    refreshed_df = filter_since(
        new_df.filter(has_all_members), "incidentdate", get_latest_fact_date(old_df)
    )
    fact_df = replace_by_key(old_df.filter(has_all_members), refreshed_df, RAW_KEY)

    def count_by_member(df: DataFrame, count_col: str) -> DataFrame:
        counts_df = value_counts(
            df.select(RAW_MEMBER_COLUMNS).toDF(*DIMENSION_NAMES), DIMENSION_NAMES
        )
        return counts_df.toDF("dimension", "member", count_col)

    join_keys = ["dimension", "member"]
    return (
        count_by_member(old_df, "rows_before")
        .join(count_by_member(new_df, "rows_after"), join_keys, "full")
        .filter("rows_before IS NULL OR rows_after IS NULL")
        .join(count_by_member(fact_df, "fact_rows"), join_keys, "left")
        .selectExpr(
            *join_keys,
            "if(rows_before IS NULL, 'added', 'removed') AS status",
            "coalesce(fact_rows, 0) AS fact_rows",
        )
    )


def reconcile_raw_to_fact(raw: DataFrame) -> DataFrame:
    """Count raw rows per year that reach the fact, and the rest by their first exclusion reason."""
    status = (
        F.when(F.isnull("incidentdate"), "no_date")
        .when(F.isnull("supervisordistrict"), "no_district")
        .when(F.isnull("battalion"), "no_battalion")
        .otherwise("fact_rows")
    )
    return raw.groupBy(F.year("incidentdate").alias("year")).agg(
        F.count("*").alias("raw_rows"),
        *(
            F.count_if(status == name).alias(name)
            for name in ("fact_rows", "no_date", "no_district", "no_battalion")
        ),
    )


def compute_restatements(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute yearly record counts immediately before and after each batch of changes.

    The table is counted once. Each change is then applied as a delta of -1 to the key's previous
    year and +1 to its new year.
    """
    year = F.when(all_not_null(RAW_MEMBER_COLUMNS), F.year("incidentdate")).alias(
        "year"
    )
    changed_df = deduplicate_latest(changes, [*RAW_KEY, "batch_at"], ["change_id"])
    existing_df = semi_join(raw, changes, RAW_KEY).select(*RAW_KEY, year)
    # Existing rows have a null batch_at, so they sort before the key's changes (at most one per batch).
    previous_year = F.lag("year").over(Window.partitionBy(*RAW_KEY).orderBy("batch_at"))
    deltas_df = (
        changed_df.select(*RAW_KEY, year, "batch_at")
        .unionByName(existing_df, allowMissingColumns=True)
        .withColumn("year_before", previous_year)
        .filter("batch_at IS NOT NULL")
        .selectExpr("batch_at", "stack(2, year, 1, year_before, -1) AS (year, step)")
    )
    yearly_deltas_df = (
        deltas_df.unionByName(
            raw.select(year, F.lit(1).alias("step")), allowMissingColumns=True
        )
        .filter("year IS NOT NULL")
        .groupBy("year", "batch_at")
        .agg(F.sum("step").alias("step"))
        .groupBy("year")
        .agg(
            F.expr("sum(if(batch_at IS NULL, step, 0)) AS opening"),
            F.expr(
                "collect_list(nvl2(batch_at, struct(batch_at, step), NULL)) AS steps"
            ),
        )
    )
    cumulative_change = F.sum("net_change").over(
        Window.partitionBy("year").orderBy("batch_at")
    )
    return (
        yearly_deltas_df.withColumn(
            "batches", changes.agg(F.collect_set("batch_at")).scalar()
        )
        .withColumn("batch_at", F.explode("batches"))
        .withColumn(
            "net_change", F.expr("coalesce(map_from_entries(steps)[batch_at], 0)")
        )
        .withColumn("total_after", F.col("opening") + cumulative_change)
        .withColumn("total_before", F.expr("total_after - net_change"))
        .filter("total_before > 0 OR total_after > 0")
        .select("batch_at", "year", "total_before", "total_after", "net_change")
    )
