"""Directory layout of the warehouse."""

import json
from urllib.parse import quote

from pyspark.sql import SparkSession

from emberline.operators.checks import repeated_keys
from emberline.plans import models
from emberline.plans.transform import DEFAULT_STAR_OPTIONS, StarOptions, StoredStar
from emberline.schema import FACT_KEY, RAW_KEY
from emberline.sources.files import Location
from emberline.sources.tables import KeyedTable, Table


class Journal:
    """A checkpoint log with one JSON file per completed step, so a restarted job can resume."""

    def __init__(self, folder: Location):
        self.folder = folder

    def outcome(self, step: str) -> dict | None:
        """Return the recorded outcome of a step, or None if it has not completed."""
        file = self._file(step)
        return json.loads(file.read_text()) if file.exists() else None

    def record(self, step: str, outcome: dict) -> None:
        self._file(step).create_text(json.dumps(outcome))

    def outcomes(self) -> list[dict]:
        """Return the recorded outcomes of all completed steps."""
        files = self.folder.children() if self.folder.exists() else []
        return [json.loads(file.read_text()) for file in files]

    def _file(self, step: str) -> Location:
        return self.folder / f"{quote(step, safe='')}.json"


class Warehouse:
    """The raw table, rejected and deleted records, star schema and journals under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        options: StarOptions = DEFAULT_STAR_OPTIONS,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.raw = KeyedTable(self.folder / "raw", RAW_KEY, sort_by=["incidentdate"])
        self.rejected = Table(self.folder / "rejected")
        self.deleted = Table(self.folder / "deleted")
        self.star = StoredStar(self.folder, options)
        self.parts = Journal(self.folder / "journal" / "parts")
        self.loads = Journal(self.folder / "journal" / "loads")
        self.builds = Journal(self.folder / "journal" / "builds")
        self.runs = Journal(self.folder / "journal" / "runs")

    def publish_views(self) -> None:
        """Register the tables that currently exist as temporary views for `spark.sql`."""
        views = {}
        if self.raw.exists():
            raw = self.raw.read()
            staging_df = models.build_staging_model(models.publish_base_view(raw))
            views |= {"raw_incidents": raw, "staging_incidents": staging_df}
        if self.rejected.exists():
            views["rejected_records"] = self.rejected.read()
        if self.deleted.exists():
            views["deleted_incidents"] = self.deleted.read()
        if self.star.fact.exists():
            star = self.star.read()
            views |= star._asdict() | {
                "repeated_fact_keys": repeated_keys(star.fact, FACT_KEY)
            }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
