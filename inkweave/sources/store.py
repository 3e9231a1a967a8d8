"""A store of plain Parquet tables with atomic multi-table commits.

    <folder>/<table>/<run>/[_bucket=<n>/]*.parquet    immutable data files
    <folder>/_commits/<version>.json                  manifest of each table's data folders

A table consists of the folders listed in the manifest, which any Parquet reader can load. A commit
writes new folders and then publishes the manifest, so a failed job leaves the previous version
intact. Only one writer may use a store at a time. Data is never deleted here; `obsolete_folders`
lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkweave.plans.filesystem import Location
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import estimate_size_bytes, run_concurrently
from inkweave.plans.staging import stage_with_totals, temporary_stages
from inkweave.sources.tables import create_literal_table

BUCKET_BYTES = 128 * 1024**2
MAX_BUCKETS = 2**14


@dataclass(frozen=True)
class Append:
    """Append `rows` to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Replace all stored rows for each key in `rows`; rows matching `delete_if` act as deletes.

    The table is hash-bucketed by key. Only the buckets affected by `rows` are rewritten, with each
    file sorted by `order`.
    """

    rows: DataFrame
    key: Sequence[str]
    delete_if: str = "false"
    order: Sequence[str] = ()


@dataclass(frozen=True)
class UncommittedTable:
    """A fully written table that is readable through `rows` but not yet committed."""

    rows: DataFrame
    folder: str


TableChange = DataFrame | UncommittedTable | Append | Upsert
TableChanges = Mapping[str, TableChange | None]
"""Changes by table name. A DataFrame or `UncommittedTable` overwrites the table; None drops it."""


class TableStore:
    """The latest committed version of the tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        latest_manifest = Location(spark, f"{self.folder}/_commits/*.json").last_match()
        self._state = (
            json.loads(Location(spark, latest_manifest).read_text())
            if latest_manifest
            else {"version": 0, "tables": {}, "properties": {}}
        )

    @property
    def tables(self) -> list[str]:
        """Names of the committed tables."""
        return list(self._state["tables"])

    @property
    def properties(self) -> dict[str, Any]:
        """Small metadata values committed with the tables."""
        return dict(self._state["properties"])

    def read(self, name: str, schema_if_absent: str | None = None) -> DataFrame:
        """Return a snapshot of a table that is unaffected by later commits."""
        metadata = self._state["tables"].get(name)
        if metadata is None:
            if schema_if_absent is None:
                raise LookupError(
                    f"no table {name!r} has been committed in {self.folder}"
                )
            return create_literal_table(self.spark, [], schema_if_absent)
        return self._scan(StructType.fromJson(metadata["schema"]), metadata["folders"])

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders that make up the current version of a table."""
        return [
            f"{self.folder}/{folder}"
            for folder in self._state["tables"][name]["folders"]
        ]

    def draft(self, name: str, rows: DataFrame) -> UncommittedTable:
        """Write a table without committing it, so that other tables can be derived from it."""
        folder = self._new_folder(name)
        rows.write.parquet(f"{self.folder}/{folder}")
        return UncommittedTable(self._scan(rows.schema, [folder]), folder)

    def commit(self, changes: TableChanges, **properties: Any) -> TableStore:
        """Atomically apply `changes` and record `properties`."""
        unchanged = {
            name: metadata
            for name, metadata in self._state["tables"].items()
            if name not in changes
        }
        names = [name for name, change in changes.items() if change is not None]
        updated = run_concurrently(
            self.spark, *(partial(self._apply, n, changes[n]) for n in names)
        )
        state = {
            "version": self._state["version"] + 1,
            "tables": {**unchanged, **dict(zip(names, updated, strict=True))},
            "properties": {**self._state["properties"], **properties},
        }
        manifest = Location(
            self.spark, f"{self.folder}/_commits/{state['version']:012d}.json"
        )
        manifest.publish_text(json.dumps(state))
        self._state = state
        return self

    def new_attachment(self, name: str) -> str:
        """Return a unique path in the store for a non-table artifact, such as an MLlib model."""
        return f"{self.folder}/_{name}/{uuid.uuid4().hex}"

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted data folders that the current version does not use."""
        active = {
            folder
            for metadata in self._state["tables"].values()
            for folder in metadata["folders"]
        }
        active_runs = {folder.partition("/_bucket=")[0] for folder in active}
        obsolete_runs = [
            run for run in self._matches("[!_]*/v[0-9]*") if run not in active_runs
        ]
        buckets = (
            bucket
            for run in active_runs - active
            for bucket in self._matches(f"{run}/_bucket=*")
        )
        return sorted(
            f"{self.folder}/{path}" for path in {*obsolete_runs, *buckets} - active
        )

    def _matches(self, pattern: str) -> list[str]:
        depth = pattern.count("/") + 1
        paths = Location(self.spark, f"{self.folder}/{pattern}").matches()
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self._state['version'] + 1}-{uuid.uuid4().hex[:12]}"

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{f}" for f in folders)
        )

    def _apply(self, name: str, change: TableChange) -> dict:
        metadata = self._state["tables"].get(name)
        existing_folders = []
        if isinstance(change, Upsert):
            if metadata:
                with temporary_stages(self.spark):
                    return self._upserted(name, metadata, change)
            change = change.rows.filter(f"({change.delete_if}) IS NOT TRUE")
        elif isinstance(change, Append):
            change = change.rows
            existing_folders = metadata["folders"] if metadata else []
        uncommitted = (
            change if isinstance(change, UncommittedTable) else self.draft(name, change)
        )
        return {
            "schema": uncommitted.rows.schema.jsonValue(),
            "folders": [*existing_folders, uncommitted.folder],
        }

    def _upserted(self, name: str, metadata: dict, change: Upsert) -> dict:
        """Rewrite the affected buckets, merging in `change` and preserving rows with other keys.

        The whole table is rebucketed if it is not bucketed yet or has outgrown its bucket count.
        """
        existing, key = self.read(name), list(change.key)
        required_buckets = min(
            MAX_BUCKETS,
            2 ** (estimate_size_bytes(existing) // BUCKET_BYTES).bit_length(),
        )
        layout = {
            "key": key,
            "n_buckets": max(required_buckets, metadata.get("n_buckets", 1)),
        }
        bucket_expr = f"pmod(xxhash64({', '.join(key)}), {layout['n_buckets']})"
        updates = change.rows.select(
            [F.col(f.name).cast(f.dataType) for f in existing.schema]
        )
        updates, totals = stage_with_totals(
            updates, buckets=f"collect_set(string({bucket_expr}))"
        )
        if not totals["buckets"]:
            return metadata
        affected_buckets = set(totals["buckets"])
        layout_matches = layout.items() <= metadata.items()
        unchanged = {
            f
            for f in metadata["folders"]
            if layout_matches and f.rpartition("=")[2] not in affected_buckets
        }
        affected_rows = self._scan(
            existing.schema, [f for f in metadata["folders"] if f not in unchanged]
        )
        folder = self._new_folder(name)
        (
            lookup(affected_rows, updates.select(*key).distinct(), key, "anti")
            .unionByName(updates.filter(f"({change.delete_if}) IS NOT TRUE"))
            .select(*existing.columns, F.expr(f"{bucket_expr} AS _bucket"))
            .hint("rebalance", "_bucket")
            .sortWithinPartitions("_bucket", *change.order)
            .write.parquet(f"{self.folder}/{folder}", partitionBy="_bucket")
        )
        new_folders = self._matches(f"{folder}/_bucket=*")
        return {**metadata, **layout, "folders": sorted([*unchanged, *new_folders])}
