"""Discovery and reading of inbox deliveries that the warehouse has not processed yet."""

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emberline.functions.text import WHITE_SPACE, is_blank
from emberline.plans import deliveries
from emberline.plans.load import NO_CONTENT, Batch
from emberline.plans.warehouse import Journal, Warehouse
from emberline.schema import UPDATED_AT
from emberline.sources.csv_records import read_csv_files
from emberline.sources.files import Location

log = logging.getLogger(__name__)

# Returns the load time for a file or directory in the inbox.
Clock = Callable[[Location], datetime]


class InboxDelivery(NamedTuple):
    """The files that one `run` ingests from the inbox entry called `name`."""

    loaded_at: datetime
    name: str
    run: str
    files: list[Location]
    is_late: bool = False


def list_pending_deliveries(
    warehouse: Warehouse, inbox: Location, clock: Clock, done: Journal
) -> list[InboxDelivery]:
    """List deliveries not recorded in `done`: started ones first, then by load time and name."""
    in_progress = {
        table.version.notes.get("run") for table in (warehouse.raw, warehouse.rejected)
    }

    def sort_key(delivery: InboxDelivery) -> tuple:
        is_started = delivery.run in in_progress or warehouse.loads.outcome(
            delivery.run
        )
        return not is_started, delivery.loaded_at, delivery.name

    discovered = (
        delivery
        for entry in inbox.children()
        for delivery in _discover_deliveries(entry, clock, warehouse)
    )
    return sorted(
        (delivery for delivery in discovered if not done.outcome(delivery.run)),
        key=sort_key,
    )


def _discover_deliveries(
    entry: Location, clock: Clock, warehouse: Warehouse
) -> Iterator[InboxDelivery]:
    """Yield the deliveries for one inbox entry.

    A file is a new delivery each time it is written, as are new part files in a directory. A run's
    part files are recorded in the journal before it starts, so a restart reads the same files.
    """
    if entry.is_file():
        yield InboxDelivery(
            clock(entry), entry.name, _name_with_mtime(entry, entry.name), [entry]
        )
        return
    unassigned_files = {
        _name_with_mtime(file, file.path.removeprefix(entry.path)): file
        for file in entry.files()
    }
    for run_index in count():
        if not unassigned_files:
            return
        run = f"{entry.name}/{run_index + 1}" if run_index else entry.name
        manifest = warehouse.parts.outcome(run)
        if manifest is None:
            warehouse.parts.record(run, manifest := {"parts": list(unassigned_files)})
        if files := [
            unassigned_files.pop(part)
            for part in manifest["parts"]
            if part in unassigned_files
        ]:
            yield InboxDelivery(
                clock(entry), entry.name, run, files, is_late=run_index > 0
            )


def _name_with_mtime(file: Location, name: str) -> str:
    return f"{name}@{file.modified_at().timestamp():.3f}"


def read_batches(
    warehouse: Warehouse, pending: Sequence[InboxDelivery], strict: bool
) -> list[Batch]:
    """Return one batch per delivery, reading and validating all of them in a single pass."""
    if not pending:
        return []
    files_by_id = {f"{i}": delivery.files for i, delivery in enumerate(pending)}
    csv = read_csv_files(warehouse.spark, files_by_id, deliveries.screen_records)
    headers = {
        header.file_id: header
        for header in deliveries.validate_headers(csv.files).collect()
    }
    batches = []
    for file_id, (loaded_at, _, run, _, is_late) in zip(files_by_id, pending):
        records_df, header = (
            csv.lines.filter(F.col("file_id") == file_id),
            headers[file_id],
        )
        rejection_reason = _get_rejection_reason(header, records_df)
        if rejection_reason not in (None, NO_CONTENT):
            log.error("Refusing %s: %s", run, rejection_reason)
        if UPDATED_AT not in header.names:
            records_df = records_df.drop(UPDATED_AT)
        finish = partial(deliveries.finish_records, names=header.names, strict=strict)
        batches.append(
            Batch(
                run,
                loaded_at,
                records_df,
                ["line_id"],
                finish,
                rejection_reason,
                is_late,
            )
        )
    return batches


def _get_rejection_reason(header: Row, records_df: DataFrame) -> str | None:
    if header.loadable:
        return None
    if invalid_columns := header.unknown_columns + header.repeated_columns:
        return f"unknown or repeated columns {invalid_columns}"
    if (header.header_text or "").strip(WHITE_SPACE):
        return "a header without the key columns, or with broken quoting"
    if records_df.filter(~is_blank(F.col("record_text"))).isEmpty():
        return NO_CONTENT
    return "no header, or parts with different headers"
