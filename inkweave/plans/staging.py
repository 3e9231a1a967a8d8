"""Staging of intermediate tables in the cluster's shared folder.

A result used by several downstream steps is written once as Parquet under `spark.checkpoint.dir`.
This truncates its lineage, survives executor loss, and gives the optimizer its actual size, so it
is broadcast only if it really is small.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from inkweave.plans.filesystem import Location

_scoped_staging_folders: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="inkweave-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_folder()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/inkweave/{prefix}-{uuid.uuid4().hex}"


def new_staging_folder(spark: SparkSession) -> str:
    """Return a new staging path, cleaned up by the enclosing `temporary_stages` block, if any."""
    folder = new_shared_path(spark, "stage")
    scope = _scoped_staging_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to the shared folder and read it back, using the `reader` session if given."""
    spark = reader or df.sparkSession
    folder = new_staging_folder(spark)
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stage_with_totals(df: DataFrame, **totals: str) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `df` and evaluate the named SQL aggregates over it in the same pass."""
    if not totals:
        return stage(df), {}
    observation = Observation()
    metrics = [F.expr(f"{aggregate} AS {name}") for name, aggregate in totals.items()]
    return stage(df.observe(observation, *metrics)), observation.get


@contextmanager
def _track_staging_folders() -> Iterator[list[str]]:
    folders: list[str] = []
    token = _scoped_staging_folders.set(folders)
    try:
        yield folders
    finally:
        _scoped_staging_folders.reset(token)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Write results before leaving the block."""
    with _track_staging_folders() as folders:
        try:
            yield
        finally:
            for folder in folders:
                Location(spark, folder).remove()


class RollingCheckpoint:
    """Checkpoints the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._folders: list[str] = []

    def advance(
        self, state: DataFrame, **totals: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint `state` with `stage_with_totals` and delete the previous checkpoint.

        The DataFrame returned by the previous call can no longer be read.
        """
        with _track_staging_folders() as folders:
            staged = stage_with_totals(state, **totals)
        for folder in self._folders:
            Location(state.sparkSession, folder).remove()
        self._folders = folders
        outer_scope = _scoped_staging_folders.get()
        if outer_scope is not None:
            outer_scope.extend(folders)
        return staged

    def advance_by(self, step_fn: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Checkpoint `step_fn(*args)` and delete any intermediate tables that `step_fn` staged."""
        with _track_staging_folders() as temp_folders:
            state = step_fn(*args)
        try:
            return self.advance(state)[0]
        finally:
            for folder in temp_folders:
                Location(state.sparkSession, folder).remove()
