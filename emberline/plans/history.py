"""Point-in-time queries on the raw table, so that published reports can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import timestamp_ntz_literal
from emberline.operators.merge import deduplicate_latest, upsert_by_key
from emberline.operators.skew import anti_join
from emberline.plans import models, reports
from emberline.schema import CORE_FIELDS, LOADED_AT, RAW_KEY, RAW_TYPES
from emberline.sources.files import Location
from emberline.sources.tables import Table


class RawHistory:
    """An immutable initial snapshot and an append-only log of the rows of every later load."""

    def __init__(self, directory: Location):
        self.start = Table(directory / "start")
        self.loads = Table(directory / "loads", [[*RAW_KEY, LOADED_AT]])

    def begin(self, raw: Location) -> None:
        """Initialize the history from a raw table's Parquet files, unless already initialized."""
        self.start.adopt(raw)
        self.loads.create({name: RAW_TYPES[name] for name in (*CORE_FIELDS, LOADED_AT)})

    def record(self, changes_df: DataFrame) -> None:
        """Append each batch of typed changes as one load, skipping batches already stored."""
        df = changes_df.withColumnRenamed("batch_at", LOADED_AT)
        new_df = anti_join(df, self.loads.read(), [LOADED_AT])
        latest_df = deduplicate_latest(new_df, [*RAW_KEY, LOADED_AT], ["change_id"])
        self.loads.append(latest_df.select(*CORE_FIELDS, LOADED_AT))

    def as_of(self, timestamp: datetime = datetime.max) -> DataFrame:
        """Return all 67 columns as of `timestamp`, plus each row's `superseded_at` time."""
        loads_df = self.loads.read()
        is_applied = F.col(LOADED_AT) <= timestamp_ntz_literal(timestamp)
        applied_df = deduplicate_latest(
            loads_df.filter(is_applied), RAW_KEY, [LOADED_AT]
        )
        superseded_at = F.min(LOADED_AT).alias("superseded_at")
        superseded_df = loads_df.filter(~is_applied).groupBy(RAW_KEY).agg(superseded_at)
        return upsert_by_key(self.start.read(), applied_df, RAW_KEY).join(
            superseded_df, RAW_KEY, "left"
        )

    def reports_as_of(self, timestamp: datetime) -> dict[str, DataFrame]:
        """Return the three standard reports as a full build at `timestamp` would produce them."""
        return reports.build_standard_reports(
            models.compute_star(self.as_of(timestamp))
        )
