"""Reports maintained incrementally from a change stream.

Late and duplicate changes are expected, so no job uses a watermark. Each micro-batch rewrites only
the affected groups. Jobs that maintain a state table write the report first and the state table
last, together with the batch ID, so a replay completes any missing writes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.functions.times import hour_start
from emberline.operators.merge import deduplicate_latest
from emberline.operators.skew import semi_join, with_group_totals
from emberline.plans.load import CHANGE_ORDER
from emberline.plans.models import RAW_MEMBER_COLUMNS
from emberline.schema import RAW_KEY
from emberline.sources.files import Location
from emberline.sources.scratch import materialize
from emberline.sources.tables import KeyedTable
from emberline.streaming.increments import (
    apply_deltas_once,
    deduplicate_stream,
    is_batch_applied,
)
from emberline.streaming.landing import Landing


def count_hourly_incidents(landing: Landing, folder: Location) -> DataFrame:
    """Maintain an exact count of distinct incidents per alarm hour and battalion."""
    # Use a struct key because a null battalion is also a valid group.
    table = KeyedTable(folder / "hourly_incidents", ["group"])
    group_key = F.struct(
        hour_start(F.col("alarmdttm")).alias("hour_start"), "battalion"
    )
    alarms_df = landing.changes().filter("alarmdttm IS NOT NULL")
    deltas_df = deduplicate_stream(
        alarms_df.select(group_key.alias("group"), "incidentnumber")
    ).selectExpr("group", "1L AS incidents")
    table.create(dict(deltas_df.dtypes))
    landing.consume(
        deltas_df, folder, lambda df, batch_id: apply_deltas_once(table, df, batch_id)
    )
    return table.read().select("group.*", "incidents")


def average_units(landing: Landing, folder: Location, raw: DataFrame) -> DataFrame:
    """Maintain the average suppression units per battalion, using `raw` as the initial snapshot.

    Each change retracts its key's previous contribution. That is read from `contributions` if the
    stream has already updated the key, and from `raw` otherwise.
    """
    report = KeyedTable(folder / "battalion_units", ["battalion_name"])
    contributions = KeyedTable(folder / "contributions", RAW_KEY)
    is_eligible = all_not_null([*RAW_MEMBER_COLUMNS, "suppressionunits"])
    contribution = F.when(
        is_eligible, F.expr("struct(battalion, bigint(suppressionunits) AS units)")
    )
    initial_df = raw.select(*RAW_KEY, contribution.alias("share"))
    stream_df = landing.changes().select(
        *RAW_KEY, *CHANGE_ORDER, contribution.alias("share")
    )
    contributions.create(dict(stream_df.dtypes))
    if not report.exists():
        totals_df = _to_signed_deltas(initial_df, 1).groupBy("battalion_name").sum()
        report.replace(totals_df.toDF("battalion_name", "records", "total_units"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(contributions, batch_id):
            return
        existing_df = contributions.read().unionByName(
            initial_df, allowMissingColumns=True
        )
        affected_df = semi_join(existing_df, batch_df, RAW_KEY)
        old_df = materialize(deduplicate_latest(affected_df, RAW_KEY, CHANGE_ORDER))
        new_df = deduplicate_latest(batch_df.unionByName(old_df), RAW_KEY, CHANGE_ORDER)
        apply_deltas_once(
            report,
            _to_signed_deltas(new_df, 1).union(_to_signed_deltas(old_df, -1)),
            batch_id,
        )
        contributions.upsert(new_df, batch=batch_id)

    landing.consume(stream_df, folder, process_batch)
    return report.read().withColumn(
        "average_suppression_units", F.expr("total_units / records")
    )


def _to_signed_deltas(contributions_df: DataFrame, sign: int) -> DataFrame:
    return contributions_df.filter("share IS NOT NULL").selectExpr(
        "share.battalion AS battalion_name",
        f"{sign}L AS records",
        f"{sign} * share.units AS total_units",
    )


def track_open_records(landing: Landing, folder: Location) -> DataFrame:
    """Track each record that arrived open, along with the version that closed it, if any."""
    status = KeyedTable(folder / "open_records", RAW_KEY)
    history = KeyedTable(folder / "close_times", ["change_id"])
    stream_df = landing.changes().select("change_id", "batch_at", *RAW_KEY, "closedttm")
    history.create(dict(stream_df.dtypes))
    status.create(dict(find_open_to_closed_transitions(history.read()).dtypes))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(history, batch_id):
            return
        # The history may have hot keys. Spark can split a skewed partition only if the other side
        # of the join is materialized.
        keys_df = materialize(batch_df.select(RAW_KEY).distinct())
        previous_df = history.read().join(keys_df, RAW_KEY, "left_semi")
        status.upsert(
            find_open_to_closed_transitions(
                batch_df.distinct().unionByName(previous_df)
            )
        )
        history.upsert(batch_df.distinct(), batch=batch_id)

    landing.consume(stream_df, folder, process_batch)
    return status.read()


def find_open_to_closed_transitions(changes_df: DataFrame) -> DataFrame:
    """Return each key's first open version and the first closed version after it, if any."""
    version = F.struct(*CHANGE_ORDER, "closedttm")
    first_open_agg = {"opening": (F.min, F.when(F.isnull("closedttm"), version))}
    is_closing = F.isnotnull("closedttm") & (version > F.col("opening"))
    return (
        with_group_totals(changes_df, RAW_KEY, first_open_agg)
        .filter("opening IS NOT NULL")
        .groupBy(*RAW_KEY, "opening")
        .agg(F.min(F.when(is_closing, version)).alias("closing"))
        .selectExpr(
            *RAW_KEY,
            "opening.change_id AS open_change_id",
            "opening.batch_at AS opened_batch_at",
            "closing.change_id AS close_change_id",
            "closing.batch_at AS closed_batch_at",
            "closing.closedttm",
            "closing IS NULL AS still_open",
        )
    )
