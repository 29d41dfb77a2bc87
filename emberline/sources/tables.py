"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and Spark cannot overwrite a folder that it is reading. Each
write therefore goes to a new folder and is committed by a numbered manifest in `_versions`, which
lists the table's folders. Readers use the highest version. A job that fails before writing the
manifest leaves the table unchanged, and a job can commit progress metadata (`notes`) atomically
with its rows.

A table supports one writer at a time. Committed folders are never deleted, because a reader may
still be using them; `unused_folders` lists those that a retention policy may delete.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import to_ddl
from emberline.operators.checks import guarding_keys, validate_primary_keys
from emberline.operators.marks import get_watermark
from emberline.operators.merge import fill_missing_columns, deduplicate_latest
from emberline.operators.skew import max_source_bytes, anti_join
from emberline.session import disable_union_output_partitioning
from emberline.sources.bucketing import (
    get_bucket_count,
    fits_broadcast,
    read_bucketed,
    write_bucketed,
)
from emberline.sources.files import NO_SUCCESS_MARKER, Location, OwnedFolder

UniqueKeys = Sequence[Sequence[str]]


class TablePart(NamedTuple):
    """A folder of Parquet files. `path` is relative to the table, or the URI of external files."""

    path: str
    size: int
    buckets: int | None = None


class TableVersion(NamedTuple):
    """A committed snapshot of a table."""

    number: int
    types: dict[str, str]
    parts: list[TablePart]
    notes: dict[str, object]


class Table:
    """A table that supports full overwrites and appends.

    Each write must be free of nulls and duplicates in every `unique` key. An instance sees the
    snapshot it first loaded, plus its own writes; reopen the table to see other writers' commits.
    """

    def __init__(self, folder: Location, unique: UniqueKeys = ()):
        self.folder = folder
        self.unique = unique

    @cached_property
    def version(self) -> TableVersion:
        """The current version, numbered 0 if the table does not exist."""
        versions_folder = self.folder / "_versions"
        manifests = versions_folder.children() if versions_folder.exists() else []
        if not manifests:
            return TableVersion(0, {}, [], {})
        latest = TableVersion(**json.loads(manifests[-1].read_text()))
        return latest._replace(parts=[TablePart(*part) for part in latest.parts])

    def exists(self) -> bool:
        return self.version.number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.folder}")
        return self._scan(self.version.parts, self.version.types)

    def create(self, schema: Mapping[str, str]) -> None:
        """Create an empty table with the given schema, unless the table already exists."""
        if not self.exists():
            self._publish(dict(schema), [], {})

    def adopt(self, source: Location) -> None:
        """Create the table from external Parquet files, unless the table already exists.

        The files are never modified, and must stay in place while any version references them.
        """
        if not self.exists():
            schema = dict(self.folder.spark.read.parquet(source.pattern).dtypes)
            self._publish(schema, [TablePart(source.uri, source.size())], {})

    def add_columns(self, column_types: Mapping[str, str]) -> None:
        """Add any of the given columns that are missing. They are null in existing rows."""
        _, schema, parts, notes = self.version
        missing = {
            name: type_name
            for name, type_name in column_types.items()
            if name not in schema
        }
        if missing:
            self._publish(schema | missing, parts, notes)

    def replace(self, rows: DataFrame, **notes: object) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._publish(dict(rows.dtypes), self._write(rows), notes)

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Append rows, creating the table if it does not exist."""
        self._require_types(rows)
        self._publish(dict(rows.dtypes), self.version.parts + self._write(rows), notes)

    def compact(self) -> None:
        """Rewrite the whole table, e.g. after many appends or adopting a large external dataset."""
        self.replace(self.read(), **self.version.notes)

    def unused_folders(self) -> list[Location]:
        """List the folders that belong only to earlier versions or to uncommitted writes."""
        in_use = {part.path.partition("/")[0] for part in self.version.parts}
        return [
            folder for folder in self.folder.children() if folder.name not in in_use
        ]

    def _require_types(self, rows: DataFrame) -> None:
        schema_diff = sorted(set(rows.dtypes) ^ set(self.version.types.items()))
        if self.exists() and schema_diff:
            raise ValueError(
                f"The rows and the table at {self.folder} differ in {schema_diff}"
            )

    def _scan(self, parts: Sequence[TablePart], schema: Mapping[str, str]) -> DataFrame:
        spark = self.folder.spark
        paths = (part.path for part in parts)
        folders = (
            Location(spark, path) if ":" in path else self.folder / path
            for path in paths
        )
        return spark.read.schema(to_ddl(schema)).parquet(
            *(folder.pattern for folder in folders)
        )

    def _write(self, rows: DataFrame, keys_are_sound: bool = False) -> list[TablePart]:
        """Stage rows in an uncommitted folder, which is deleted if validation or writing fails."""
        folder = OwnedFolder(self.folder, f"v{self.version.number + 1}")
        try:
            return self._save(rows, folder, () if keys_are_sound else self.unique)
        except Exception:
            folder.remove()
            raise

    def _save(
        self, rows: DataFrame, folder: OwnedFolder, unique: UniqueKeys
    ) -> list[TablePart]:
        with guarding_keys(rows, unique) as checked_df:
            checked_df.write.options(**NO_SUCCESS_MARKER).parquet(
                folder.path, mode="append"
            )
        return [TablePart(folder.name, folder.size())]

    def _publish(
        self, schema: dict[str, str], parts: list[TablePart], notes: dict[str, object]
    ) -> None:
        version = TableVersion(self.version.number + 1, schema, parts, notes)
        manifest = self.folder / "_versions" / f"{version.number:010d}.json"
        manifest.create_text(json.dumps(version._asdict()))
        self.version = version


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the affected rows.

    The first part is the base, a full copy of the table. Later parts are deltas that are applied
    at read time. Small deltas are compacted together; the base is rewritten only when the deltas
    exceed it in size.

    A base that is too large to broadcast is bucketed by key, so neither reads nor upserts shuffle
    it. External files are bucketed before their first upsert. Each bucket is sorted by `sort_by`,
    which enables data skipping for filters on those columns.
    """

    MAX_EDIT_PARTS = 16
    # Deltas below this total size are mostly Parquet footers and never justify rewriting the base.
    NEGLIGIBLE_BYTES = 16 * 2**20
    _EDIT_TYPES = {"_version": "int", "_deleted": "boolean"}

    def __init__(
        self, folder: Location, key: Sequence[str], sort_by: Sequence[str] = ()
    ):
        super().__init__(folder, unique=[key])
        self.key = list(key)
        self.sort_by = sort_by or key
        disable_union_output_partitioning(folder.spark)

    def read(self) -> DataFrame:
        _, schema, parts, _ = self.version
        if len(parts) < 2:
            return super().read()
        deltas_df = self._scan(parts[1:], schema | self._EDIT_TYPES)
        unchanged_df = self._untouched_by(deltas_df)
        if len(parts) > 2:
            deltas_df = self._newest_edits(parts[1:])
        return (
            deltas_df.filter("NOT _deleted")
            .drop(*self._EDIT_TYPES)
            .unionByName(unchanged_df)
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the current rows whose key occurs in `rows`. Large key sets use a bucketed join."""
        keys_df = rows.select(self.key).distinct()
        size = max_source_bytes(rows)
        parts = self.version.parts
        if parts and parts[0].buckets and fits_broadcast(self.folder.spark, size):
            # Spark overestimates the size of even a small join result, and would shuffle the base.
            keys_df = keys_df.repartition(parts[0].buckets, *self.key)
        else:
            keys_df = self._beside_copy(keys_df, size)
        return (
            self.read().join(keys_df, self.key, "left_semi").select(*self.version.types)
        )

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Upsert rows. As in any write to a keyed table, they replace those with the same key."""
        self.upsert(rows, **notes)

    def upsert(
        self,
        rows: DataFrame,
        scope: DataFrame | None = None,
        keys_are_sound: bool = False,
        **notes: object,
    ) -> None:
        """Insert new rows, and update the supplied columns of existing rows by key.

        Keys in `scope` but not in `rows` are deleted. The table is created if it does not exist.
        No version is committed if there are no changes or notes. Set `keys_are_sound` to skip key
        validation when the rows are already deduplicated and have no null keys.
        """
        self._tidy()
        version_number, schema, parts, _ = self.version
        if self.exists() and rows.columns != list(schema):
            rows = fill_missing_columns(rows, self.read_matching(rows), self.key)
        self._require_types(rows)
        if not parts:
            self._publish(dict(rows.dtypes), self._write(rows, keys_are_sound), notes)
            return
        deltas_df = rows.withColumn("_deleted", F.lit(False))
        if scope is not None:
            deleted_keys_df = anti_join(
                scope.select(self.key).distinct(), rows, self.key
            )
            tombstones_df = deleted_keys_df.withColumn("_deleted", F.lit(True))
            deltas_df = deltas_df.unionByName(tombstones_df, allowMissingColumns=True)
        new_parts = self._write(
            deltas_df.withColumn("_version", F.lit(version_number + 1)), keys_are_sound
        )
        if new_parts or notes:
            self._publish(schema, parts + new_parts, notes)

    def greatest(self, column: str) -> object | None:
        """Return the column's current maximum, or None if the table or column does not exist.

        The maximum is usually in the latest part. Nothing supersedes that part, so in that case
        a single-column scan is enough and no join is needed.
        """
        _, schema, parts, _ = self.version
        if not parts or column not in schema:
            return None
        is_latest_part = F.col("_metadata.file_path").contains(parts[-1].path)
        values_df = super()._scan(parts, {column: schema[column]})
        overall_max, latest_max = values_df.agg(
            F.max(column), F.max(F.when(is_latest_part, F.col(column)))
        ).first()
        if len(parts) == 1 or overall_max == latest_max:
            return overall_max
        return get_watermark(self.read(), column)

    def _newest_edits(self, parts: Sequence[TablePart]) -> DataFrame:
        """Return the latest delta row for each key in the given parts."""
        deltas_df = self._scan(parts, self.version.types | self._EDIT_TYPES)
        # By default a task sorts a whole file split to deduplicate it, although a key occurs at
        # most once per part. Repartitioning first limits each sort to one bucket's worth of rows.
        if num_buckets := get_bucket_count(
            self.folder.spark, sum(part.size for part in parts)
        ):
            deltas_df = deltas_df.repartition(
                max(num_buckets, self.version.parts[0].buckets or 0), *self.key
            )
        return deduplicate_latest(deltas_df, self.key, ["_version"])

    def _untouched_by(self, deltas_df: DataFrame) -> DataFrame:
        """Return the base rows whose key does not occur in the deltas."""
        base_part, *delta_parts = self.version.parts
        keys_df = self._beside_copy(
            deltas_df.select(self.key), sum(part.size for part in delta_parts)
        )
        return self._scan([base_part], self.version.types).join(
            keys_df, self.key, "left_anti"
        )

    def _beside_copy(self, keys_df: DataFrame, size: int) -> DataFrame:
        """Pick a strategy for joining keys to the base, given their source's `size` in bytes."""
        if not self.version.parts or fits_broadcast(self.folder.spark, size):
            return keys_df
        # Spark underestimates the size of key columns selected from wide rows, and would broadcast
        # millions of keys. A shuffled hash join avoids sorting the base but cannot spill, so it is
        # used only up to the data volume that the buckets were sized for.
        base_part = self.version.parts[0]
        if base_part.buckets and size <= base_part.size:
            return keys_df.repartition(base_part.buckets, *self.key).hint(
                "shuffle_hash"
            )
        return keys_df.hint("merge")

    def _scan(self, parts: Sequence[TablePart], schema: Mapping[str, str]) -> DataFrame:
        if len(parts) == 1 and parts[0].buckets:
            path, _, num_buckets = parts[0]
            return read_bucketed(
                self.folder / path, to_ddl(schema), self.key, num_buckets
            )
        return super()._scan(parts, schema)

    def _save(
        self, rows: DataFrame, folder: OwnedFolder, unique: UniqueKeys
    ) -> list[TablePart]:
        if "_version" in rows.columns:
            parts = super()._save(rows, folder, unique)
            if not self._scan(parts, self._EDIT_TYPES).isEmpty():
                return parts
            folder.remove()
            return []
        num_buckets = get_bucket_count(folder.spark, max_source_bytes(rows))
        if not num_buckets:
            return super()._save(rows, folder, unique)
        bucketed_df = rows.repartition(num_buckets, *self.key)
        write_bucketed(bucketed_df, folder, self.key, num_buckets, self.sort_by)
        parts = [TablePart(folder.name, folder.size(), num_buckets)]
        # Validating keys after the write avoids a second sort of the full rows and needs no shuffle.
        if unique:
            validate_primary_keys(self._scan(parts, dict(rows.dtypes)), unique)
        return parts

    def _tidy(self) -> None:
        """Compact the table if needed before the next delta, without changing its rows."""
        _, schema, parts, notes = self.version
        if not parts:
            return
        base_part, *delta_parts = parts
        delta_sizes = [part.size for part in delta_parts]
        needs_bucketing = not base_part.buckets and get_bucket_count(
            self.folder.spark, base_part.size
        )
        if needs_bucketing or sum(delta_sizes) > max(
            base_part.size, self.NEGLIGIBLE_BYTES
        ):
            self.compact()
        elif len(delta_parts) >= self.MAX_EDIT_PARTS:
            # Skip leading deltas larger than all later ones combined, to limit write amplification.
            merge_start = 0
            while merge_start < len(delta_parts) - 2 and delta_sizes[merge_start] > sum(
                delta_sizes[merge_start + 1 :]
            ):
                merge_start += 1
            merged_parts = self._write(
                self._newest_edits(delta_parts[merge_start:]), keys_are_sound=True
            )
            self._publish(
                schema, [base_part, *delta_parts[:merge_start], *merged_parts], notes
            )


class PartitionedTable(Table):
    """A table partitioned by a non-null integer column, such as a year."""

    def __init__(self, folder: Location, column: str, unique: UniqueKeys = ()):
        super().__init__(folder, unique)
        self.column = column

    def read_partitions(self, partition_values: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._scan(self._parts_of(partition_values), self.version.types)

    def replace_partitions(
        self, partition_values: Iterable[int], rows: DataFrame
    ) -> None:
        """Atomically overwrite the given partitions with `rows`. Those with no rows are emptied."""
        replaced_parts = self._parts_of(partition_values)
        retained_parts = [
            part for part in self.version.parts if part not in replaced_parts
        ]
        self._require_types(rows)
        self._publish(self.version.types, retained_parts + self._write(rows), {})

    def _parts_of(self, partition_values: Iterable[int]) -> list[TablePart]:
        suffixes = tuple(f"/{self.column}={value}" for value in partition_values)
        return [part for part in self.version.parts if part.path.endswith(suffixes)]

    def _scan(self, parts: Sequence[TablePart], schema: Mapping[str, str]) -> DataFrame:
        physical_names = (
            "_partition" if name == self.column else name for name in schema
        )
        return (
            super()
            ._scan(parts, dict(zip(physical_names, schema.values())))
            .toDF(*schema)
        )

    def _save(
        self, rows: DataFrame, folder: OwnedFolder, unique: UniqueKeys
    ) -> list[TablePart]:
        # Copy the partition column into the files so folders from different writes read as one table.
        output_df = rows.withColumn("_partition", F.col(self.column))
        output_df.write.parquet(folder.path, mode="append", partitionBy=self.column)
        parts = [
            TablePart(f"{folder.name}/{child.name}", child.size())
            for child in folder.children()
        ]
        # Validating keys after the write avoids shuffling the full rows.
        if unique:
            validate_primary_keys(self._scan(parts, dict(rows.dtypes)), unique)
        return parts
