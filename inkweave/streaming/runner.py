"""Write a stream to a `TableStore`, applying each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from inkweave.plans.filesystem import Location
from inkweave.plans.staging import stage, temporary_stages
from inkweave.sources.store import TableChanges, TableStore

# Without a watermark, state is never evicted, so keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    defaults = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition gets a state store, and the default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_stream(
    stream: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame], TableChanges],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit `build_changes(batch)` to `store` for each micro-batch of `stream`.

    With a `trigger_interval` such as "1 minute", the query runs until stopped; otherwise it stops
    after processing all available data. Restarting on the same store resumes from the checkpoint.
    The batch ID is committed with the changes, so batches replayed after a restart are skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.properties.get("batch_id", -1):
            # Stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_stages(store.spark):
            store.commit(
                build_changes(stage(batch, reader=store.spark)), batch_id=batch_id
            )

    checkpoint = f"{store.folder}/_stream"
    if (
        "batch_id" in store.properties
        and not Location(store.spark, checkpoint).matches()
    ):
        raise RuntimeError(
            f"{checkpoint} is gone, so the stream cannot tell where to resume"
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _apply_state_defaults(stream.sparkSession):
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
