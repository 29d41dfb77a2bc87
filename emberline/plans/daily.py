"""The daily job: load each delivery, then refresh and validate the star schema if data changed.

All state is stored in the warehouse directory. The job is resumable and idempotent: it can be
interrupted at any point and restarted, and rerunning it after success is a no-op.
"""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import SparkSession

from emberline.operators.checks import ValidationResult
from emberline.plans.inbox import (
    Clock,
    InboxDelivery,
    read_batches,
    list_pending_deliveries,
)
from emberline.plans.load import Batch, LoadOutcome, load_batch
from emberline.plans.transform import DEFAULT_STAR_OPTIONS, StarOptions
from emberline.plans.warehouse import Warehouse
from emberline.schema import LOADED_AT, RAW_TYPES
from emberline.session import run_in_parallel
from emberline.sources.files import Location
from emberline.sources.scratch import scratch_scope
from emberline.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    """The load outcomes of one job invocation, and each build's validation result keyed by run."""

    loads: list[LoadOutcome] = field(default_factory=list)
    builds: dict[str, ValidationResult] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        """False if a delivery was refused or a check failed."""
        any_refused = any(load.status == "refused" for load in self.loads)
        return not any_refused and all(
            validation.passed for validation in self.builds.values()
        )


@dataclass(frozen=True)
class RunOutcome:
    """The outcome of one delivery, and the table row counts after it was processed."""

    delivery: str
    loaded_at: str
    status: str
    reason: str | None
    records_read: int
    records_rejected: int
    records_skipped: int
    records_accepted: int
    raw_rows: int
    fact_rows: int
    failed_checks: int | None
    run_failed: bool


def run_daily(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    clock: Clock = Location.modified_at,
    mark_column: str | None = LOADED_AT,
    strict: bool = False,
    options: StarOptions = DEFAULT_STAR_OPTIONS,
) -> JobResult:
    """Load, transform and validate the new CSV deliveries from `inbox_dir` into `warehouse_dir`.

    `clock` returns each delivery's load time, which also sets their order. See `load_batch` for
    `mark_column`. With `strict`, a fractional or overflowing integer in a loaded row fails the job.
    """
    warehouse = Warehouse(spark, warehouse_dir, options)
    pending = list_pending_deliveries(
        warehouse, Location(spark, inbox_dir), clock, done=warehouse.runs
    )
    warehouse.raw.create(RAW_TYPES)
    with scratch_scope(spark):
        to_load = [
            delivery
            for delivery in pending
            if not warehouse.loads.outcome(delivery.run)
        ]
        batches = {
            batch.name: batch for batch in read_batches(warehouse, to_load, strict)
        }
        result = JobResult(builds=_build_if_stale(warehouse))
        for delivery in pending:
            if delivery.run in batches:
                result.builds |= run_batches(
                    warehouse, [batches[delivery.run]], mark_column
                ).builds
            result.loads.append(LoadOutcome(**warehouse.loads.outcome(delivery.run)))
            outcome = _make_run_outcome(warehouse, delivery, result.loads[-1])
            warehouse.runs.record(delivery.run, asdict(outcome))
        return result


def get_run_history(warehouse: Warehouse) -> list[RunOutcome]:
    """Return the stored outcome of every daily run, sorted by load time and delivery name."""
    outcomes = (RunOutcome(**outcome) for outcome in warehouse.runs.outcomes())
    return sorted(outcomes, key=lambda outcome: (outcome.loaded_at, outcome.delivery))


def load_deliveries(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    clock: Clock = Location.modified_at,
    mark_column: str | None = LOADED_AT,
    strict: bool = False,
) -> list[LoadOutcome]:
    """Load the new CSV deliveries into the raw table without refreshing the star schema."""
    warehouse = Warehouse(spark, warehouse_dir)
    pending = list_pending_deliveries(
        warehouse, Location(spark, inbox_dir), clock, done=warehouse.loads
    )
    warehouse.raw.create(RAW_TYPES)
    with scratch_scope(spark):
        batches = read_batches(warehouse, pending, strict)
        return [load_batch(warehouse, batch, mark_column) for batch in batches]


def run_batches(
    warehouse: Warehouse, batches: Iterable[Batch], mark_column: str | None = LOADED_AT
) -> JobResult:
    """Complete any build left pending by an earlier invocation, then load and transform each batch.

    A failed check marks its run as failed, but tables are not rolled back and later runs continue.
    """
    result = JobResult(builds=_build_if_stale(warehouse))
    for batch in batches:
        result.loads.append(load_batch(warehouse, batch, mark_column))
        log.info("%s", result.loads[-1])
        result.builds.update(_build_if_stale(warehouse))
    return result


def _build_if_stale(warehouse: Warehouse) -> dict[str, ValidationResult]:
    """Refresh and validate the star schema, unless already done for this raw table version."""
    version = warehouse.raw.version
    step_name = _build_step_name(warehouse)
    if not version.parts or warehouse.builds.outcome(step_name) is not None:
        return {}
    warehouse.star.build(warehouse.raw.read())
    count_tasks = (
        partial(_count_rows, table) for table in (warehouse.raw, warehouse.star.fact)
    )
    validation, *row_counts = run_in_parallel(
        warehouse.spark, [warehouse.star.check, *count_tasks]
    )
    run = version.notes.get("run", step_name)
    state = {"sizes": row_counts, "fact_version": warehouse.star.fact.version.number}
    warehouse.builds.record(
        step_name, {"run": run, "failures": validation.failures, **state}
    )
    if not validation.passed:
        log.error("Checks failed after run %s: %s", run, validation.failures)
    return {run: validation}


def _build_step_name(warehouse: Warehouse) -> str:
    return f"raw-version-{warehouse.raw.version.number}"


def _count_rows(table: Table) -> int:
    return table.read().count() if table.version.parts else 0


def _make_run_outcome(
    warehouse: Warehouse, delivery: InboxDelivery, load: LoadOutcome
) -> RunOutcome:
    build = warehouse.builds.outcome(_build_step_name(warehouse)) or {}
    failed_checks = len(build["failures"]) if load.status == "loaded" else None
    if build.get("fact_version") == warehouse.star.fact.version.number:
        row_counts = build["sizes"]
    else:
        row_counts = _count_rows(warehouse.raw), _count_rows(warehouse.star.fact)
    return RunOutcome(
        delivery.name,
        delivery.loaded_at.isoformat(" "),
        load.status,
        load.unloadable,
        load.rows_read,
        load.rows_rejected,
        load.rows_read - load.rows_rejected - load.rows_accepted,
        load.rows_accepted,
        *row_counts,
        failed_checks,
        run_failed=load.status == "refused" or bool(failed_checks),
    )
