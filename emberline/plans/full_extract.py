"""Reconciliation of the warehouse against a full extract, including deletions at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.functions.times import timestamp_ntz_literal
from emberline.operators.checks import ValidationResult
from emberline.operators.cleaning import add_load_timestamp
from emberline.operators.marks import get_watermark
from emberline.operators.merge import deduplicate_latest
from emberline.operators.skew import semi_join
from emberline.plans import models
from emberline.plans.load import FEED_ORDER, clean_extract, validate_extract, set_aside
from emberline.plans.warehouse import Warehouse
from emberline.schema import UPDATED_AT, FIELD_NAMES, LOADED_AT, RAW_KEY, RAW_TYPES
from emberline.sources.scratch import materialize


def find_source_deletions(raw: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return the raw rows whose key is missing from the extract.

    An extract with no valid keys is not evidence of deletion, so it yields no rows.
    """
    keys_df = materialize(clean_extract(extract_df.select(RAW_KEY))).filter(
        all_not_null(RAW_KEY)
    )
    incidents_df = keys_df.select(
        "incidentnumber", F.lit(True).alias("remains")
    ).distinct()
    deleted_df = raw.join(keys_df, RAW_KEY, "left_anti").filter(
        F.lit(not keys_df.isEmpty())
    )
    return deleted_df.join(incidents_df, "incidentnumber", "left").select(
        *RAW_KEY,
        *("incidentdate", "battalion", "supervisordistrict", UPDATED_AT, LOADED_AT),
        F.isnull("remains").alias("whole_incident"),
        all_not_null(models.RAW_MEMBER_COLUMNS).alias("in_fact"),
    )


def sync_full_extract(
    warehouse: Warehouse, extract_df: DataFrame
) -> tuple[DataFrame, ValidationResult]:
    """Sync the raw table and star schema to an all-string extract, regardless of update times.

    Only changed rows are written, and deleted rows are archived in `warehouse.deleted`. Returns the
    changed keys with their `outcome` (inserted, updated or deleted) and the star schema's
    validation result. The job can be retried after an interruption, and is a no-op after success.
    """
    raw = warehouse.raw
    loaded_at = get_watermark(extract_df, "drop_at")
    run = f"full-extract@{loaded_at}"
    raw.create(RAW_TYPES)
    warehouse.deleted.create(RAW_TYPES | {"deleted_at": "timestamp_ntz"})
    if not warehouse.loads.outcome(run):
        set_aside(warehouse.rejected, validate_extract(extract_df), "row_id", run)
        warehouse.loads.record(run, {"run": run})

    diff_df = materialize(_diff_by_key(raw.read(), clean_extract(extract_df)))
    if not diff_df.isEmpty():
        deleted_df = materialize(
            semi_join(raw.read(), diff_df.filter("outcome = 'deleted'"), RAW_KEY)
        )
        if warehouse.deleted.version.notes.get("run") != run:
            warehouse.deleted.append(
                deleted_df.withColumn("deleted_at", timestamp_ntz_literal(loaded_at)),
                run=run,
            )
        upserts_df = clean_extract(
            semi_join(extract_df, diff_df, ["row_id"]).select(*FIELD_NAMES)
        )
        raw.upsert(
            add_load_timestamp(upserts_df, LOADED_AT, loaded_at), scope=deleted_df
        )
    step_name = f"full-build-of-raw-version-{raw.version.number}"
    if not warehouse.builds.outcome(step_name):
        warehouse.star.build(raw.read(), full_refresh=True)
        warehouse.builds.record(
            step_name, {"run": run, "failures": warehouse.star.check().failures}
        )
    validation = ValidationResult(warehouse.builds.outcome(step_name)["failures"])
    return diff_df.select(*RAW_KEY, "outcome"), validation


def _diff_by_key(stored_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return changed keys with their `outcome` and `row_id`, shuffling hashes instead of rows."""
    # xxhash64 skips nulls, so hash a null mask as well. Two seeds give a 128-bit hash.
    hash_inputs = [F.array(*map(F.isnull, FIELD_NAMES)), *FIELD_NAMES]
    row_hash = F.array(*(F.xxhash64(F.lit(seed), *hash_inputs) for seed in (0, 1)))
    hashed_df = materialize(
        extract_df.select(*RAW_KEY, *FEED_ORDER, row_hash.alias("new"))
    )
    hashed_df = hashed_df.filter(all_not_null(RAW_KEY))
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    return (
        stored_df.filter(F.lit(not hashed_df.isEmpty()))
        .select(*RAW_KEY, row_hash.alias("old"))
        .join(deduplicate_latest(hashed_df, RAW_KEY, FEED_ORDER), RAW_KEY, "full")
        .filter("NOT old <=> new")
        .select(*RAW_KEY, "row_id", change_type.otherwise("updated").alias("outcome"))
    )
