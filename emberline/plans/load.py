"""The load job: clean extracts and upsert them into the raw table.

Extracts mostly repeat rows that are already loaded, so only the key and update time are cleaned up
front. That is enough to filter and deduplicate; other fields are parsed only for the rows to load.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.functions.times import timestamp_ntz_literal
from emberline.operators.cleaning import (
    TypeMap,
    coerce_by_type_map,
    normalize_column_names,
    add_load_timestamp,
)
from emberline.operators.marks import is_newer_than
from emberline.operators.merge import deduplicate_latest
from emberline.operators.skew import semi_join
from emberline.plans.warehouse import Warehouse
from emberline.schema import (
    UPDATED_AT,
    FIELD_TYPES,
    LOADED_AT,
    RAW_KEY,
    RAW_TYPES,
    UNTRIMMED_FIELD_NAMES,
)
from emberline.session import run_in_parallel
from emberline.sources.scratch import materialize
from emberline.sources.tables import KeyedTable, Table

INCIDENT_TYPES = TypeMap(FIELD_TYPES, untrimmed=UNTRIMMED_FIELD_NAMES)

# The fields that determine whether a row is loaded.
CONTROL_FIELDS = (*RAW_KEY, UPDATED_AT)
_CONTROL_FIELD_TYPES = TypeMap({name: FIELD_TYPES[name] for name in CONTROL_FIELDS})
_OTHER_FIELD_TYPES = TypeMap(
    {
        name: type_name
        for name, type_name in FIELD_TYPES.items()
        if name not in CONTROL_FIELDS
    },
    untrimmed=UNTRIMMED_FIELD_NAMES,
)

# Ordering columns: load time, then position within the delivery. A feed holds all-string
# extracts; changes are typed rows that may supply only some of the fields.
FEED_ORDER = ["drop_at", "row_id"]
CHANGE_ORDER = ["batch_at", "change_id"]

NO_CONTENT = "no content"


@dataclass(frozen=True)
class Batch:
    """The input of one run. Each batch name is loaded only once.

    `rows` holds the typed key, the update time if supplied, and the two columns added by
    `flag_missing_keys`. Rows are deduplicated by key, keeping the last by the `order` columns.
    `finish` parses and casts the remaining fields of the deduplicated rows. `unloadable` is the
    reason the whole delivery cannot be loaded, if any. `is_late` marks late-arriving data from a
    delivery that an earlier run already processed.
    """

    name: str
    loaded_at: datetime
    rows: DataFrame
    order: Sequence[str]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    unloadable: str | None = None
    is_late: bool = False


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one run. Rows neither rejected nor accepted were skipped by the watermark."""

    run: str
    mark: str | None
    rows_read: int
    rows_rejected: int
    rows_accepted: int
    unloadable: str | None = None

    @property
    def status(self) -> str:
        """One of `empty`, `refused`, `loaded` or `nothing_new`."""
        if self.unloadable:
            return "empty" if self.unloadable == NO_CONTENT else "refused"
        return "loaded" if self.rows_accepted else "nothing_new"


def clean_extract(extract_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the incident fields present in an all-string extract; other columns pass through."""
    return coerce_by_type_map(extract_df, INCIDENT_TYPES, strict)


def get_supplied_fields(rows: DataFrame) -> list[str]:
    """Return the names of the columns that are incident fields."""
    return [name for name in rows.columns if name in FIELD_TYPES]


def missing_key_reason() -> Column:
    """Return `missing_key` for a typed row with a null in any key column, otherwise null."""
    return F.when(~all_not_null(RAW_KEY), "missing_key")


def flag_missing_keys(
    rows: DataFrame, source_record: Column | None = None
) -> DataFrame:
    """Add a rejection `reason` and the `record_text` for repair to typed rows with a null key."""
    record_json = F.to_json(
        F.struct(*get_supplied_fields(rows)) if source_record is None else source_record
    )
    return rows.withColumns(
        {
            "reason": missing_key_reason(),
            "record_text": F.when(~all_not_null(RAW_KEY), record_json),
        }
    )


def validate_extract(extract_df: DataFrame) -> DataFrame:
    """Clean the control fields and flag rows with missing keys, preserving their original text."""
    typed_df = coerce_by_type_map(
        extract_df.withColumn("_delivered", F.struct("*")), _CONTROL_FIELD_TYPES
    )
    return flag_missing_keys(typed_df, F.col("_delivered")).drop("_delivered")


def finish_cleaning(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Clean the fields that `validate_extract` left as strings."""
    return coerce_by_type_map(validated_df, _OTHER_FIELD_TYPES, strict)


def build_extract_batch(
    name: str,
    loaded_at: datetime,
    extract_df: DataFrame,
    order_by: Sequence[str],
    strict: bool = False,
) -> Batch:
    """Build a batch from an all-string extract from any source, normalizing its column names."""
    df = normalize_column_names(extract_df)
    if unknown_columns := sorted(set(df.columns) - {*FIELD_TYPES, *order_by}):
        raise ValueError(f"The raw table has no column {', '.join(unknown_columns)}")
    return Batch(
        name,
        loaded_at,
        validate_extract(df),
        order_by,
        partial(finish_cleaning, strict=strict),
    )


def build_feed_batches(feed_df: DataFrame) -> list[Batch]:
    """Build one batch per `drop_at` value, oldest first, reading the feed only once."""
    groups = _split_by_batch_time(
        materialize(validate_extract(feed_df), partition_by="drop_at"), "drop_at"
    )
    return [
        Batch(ts.isoformat(), ts, df, ["row_id"], finish_cleaning) for ts, df in groups
    ]


def build_change_batches(changes_df: DataFrame) -> list[Batch]:
    """Build one batch per `batch_at` value of the typed changes, oldest first."""
    groups = _split_by_batch_time(flag_missing_keys(changes_df), "batch_at")
    return [Batch(ts.isoformat(), ts, df, ["change_id"]) for ts, df in groups]


def _split_by_batch_time(
    rows: DataFrame, time_column: str
) -> list[tuple[datetime, DataFrame]]:
    """Return a (timestamp, rows) pair for each distinct value of `time_column`, oldest first."""
    timestamps = sorted(ts for (ts,) in rows.select(time_column).distinct().collect())
    return [
        (ts, rows.filter(F.col(time_column) == timestamp_ntz_literal(ts)))
        for ts in timestamps
    ]


def load_batch(
    warehouse: Warehouse, batch: Batch, mark_column: str | None = LOADED_AT
) -> LoadOutcome:
    """Quarantine a batch's rejected rows and upsert the valid rows newer than the watermark.

    By default the watermark is the table's latest load time, which misses late-arriving rows. With
    `data_as_of` as `mark_column`, each row is instead compared with the stored update time of its
    own key, as are the rows of a late batch. None loads every row with a valid key. A run that was
    interrupted at any point is safe to retry.
    """
    outcome = warehouse.loads.outcome(batch.name)
    if outcome is None:
        warehouse.raw.create(RAW_TYPES)
        tasks = [
            partial(_upsert_accepted, warehouse.raw, batch, mark_column),
            partial(
                set_aside, warehouse.rejected, batch.rows, batch.order[-1], batch.name
            ),
        ]
        outcome, _ = run_in_parallel(warehouse.spark, tasks)
        warehouse.loads.record(batch.name, outcome)
    return LoadOutcome(**outcome)


def set_aside(rejected: Table, rows: DataFrame, position: str, run: str) -> None:
    """Append rows with a rejection `reason` to the `rejected` table, once per run."""
    invalid_df = rows.filter("reason IS NOT NULL")
    if rejected.version.notes.get("run") != run and not invalid_df.isEmpty():
        lineage_columns = F.lit(run).alias("run"), F.col(position).alias("position")
        records_df = invalid_df.select(*lineage_columns, "reason", "record_text")
        rejected.append(records_df.hint("rebalance"), run=run)


def _upsert_accepted(raw: KeyedTable, batch: Batch, mark_column: str | None) -> dict:
    if raw.version.notes.get("run") == batch.name:
        return raw.version.notes["outcome"]
    df = batch.rows
    watermark = None
    is_new = F.lit(True)
    last_load_time = _get_last_load_time(raw) if mark_column == LOADED_AT else None
    if mark_column and UPDATED_AT in df.columns:
        if mark_column == UPDATED_AT or batch.is_late:
            df = _add_key_watermarks(df, raw)
            is_new = F.isnull("own_mark") | (F.col(UPDATED_AT) > F.col("own_mark"))
        else:
            watermark = last_load_time
            is_new = is_newer_than(UPDATED_AT, last_load_time)
    is_accepted = F.isnull("reason") & is_new
    counts = df.agg(F.count("*"), F.count("reason"), F.count_if(is_accepted)).first()
    outcome = asdict(
        LoadOutcome(
            batch.name,
            watermark and watermark.isoformat(" "),
            *counts,
            batch.unloadable,
        )
    )
    if outcome["rows_accepted"]:
        latest_df = batch.finish(
            deduplicate_latest(df.filter(is_accepted), RAW_KEY, batch.order)
        )
        supplied_df = latest_df.select(get_supplied_fields(latest_df))
        metadata = {"run": batch.name, "outcome": outcome}
        if mark_column == LOADED_AT and batch.loaded_at >= (
            last_load_time or datetime.min
        ):
            metadata["last_load"] = batch.loaded_at.isoformat()
        upserts_df = add_load_timestamp(supplied_df, LOADED_AT, batch.loaded_at)
        raw.upsert(upserts_df, keys_are_sound=True, **metadata)
    return outcome


def _get_last_load_time(raw: KeyedTable) -> datetime | None:
    """Return the table's latest load time, from version metadata if available to avoid a scan."""
    cached_time = raw.version.notes.get("last_load")
    return (
        datetime.fromisoformat(cached_time) if cached_time else raw.greatest(LOADED_AT)
    )


def _add_key_watermarks(rows: DataFrame, raw: KeyedTable) -> DataFrame:
    """Add `own_mark`, a per-key watermark holding the stored update time of the row's key.

    An update time later than its own load time is invalid and would block corrections, so it is
    capped at the load time.
    """
    key_watermark = F.when(
        F.isnotnull(UPDATED_AT), F.least(UPDATED_AT, LOADED_AT)
    ).alias("own_mark")
    watermarks_df = materialize(raw.read_matching(rows).select(*RAW_KEY, key_watermark))
    return rows.join(watermarks_df, RAW_KEY, "left")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the most recently delivered change for each key."""
    return deduplicate_latest(changes_df, RAW_KEY, CHANGE_ORDER)


def merge_changes(raw: KeyedTable, changes_df: DataFrame) -> None:
    """Upsert typed changes as one load, keeping each key's last delivery regardless of update time.

    A null key or a column that is not in the table fails the whole load.
    """
    if not changes_df.isEmpty():
        raw.upsert(_to_raw_rows(get_latest_changes(changes_df)))


def merge_by_edit_time(raw: KeyedTable, changes_df: DataFrame) -> DataFrame:
    """Upsert typed changes by source update time, so that stale changes never overwrite newer data.

    The incoming change wins ties. Returns each key with its `outcome`: inserted, updated or kept.
    """
    stored_df = semi_join(raw.read(), changes_df, RAW_KEY)
    stored_times_df = stored_df.selectExpr(
        *RAW_KEY, f"{UPDATED_AT} AS stored_edit", "true AS is_stored"
    )
    is_fresh = F.isnull("stored_edit") | (F.col(UPDATED_AT) >= F.col("stored_edit"))
    outcome = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(is_fresh, "updated")
        .otherwise("kept")
    )
    classified_df = materialize(
        deduplicate_latest(changes_df, RAW_KEY, [UPDATED_AT, *CHANGE_ORDER])
        .join(stored_times_df, RAW_KEY, "left")
        .select(*changes_df.columns, outcome.alias("outcome"))
    )
    upserts_df = classified_df.filter("outcome != 'kept'").drop("outcome")
    if not upserts_df.isEmpty():
        raw.upsert(_to_raw_rows(upserts_df))
    return classified_df.select(*RAW_KEY, "outcome")


def _to_raw_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumnRenamed("batch_at", LOADED_AT).drop("change_id")
