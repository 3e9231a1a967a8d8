"""Deduplicate streaming rows, regardless of how often or how late they are redelivered."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_deliveries(stream: DataFrame, row_id: str) -> DataFrame:
    """Keep the first row received for each non-null `row_id`.

    Streaming `dropDuplicates` has no map-side aggregation, so a heavily duplicated row would skew
    the shuffle onto one task. To avoid this, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch.column(row_id), return_index=True)
            yield (
                batch if len(first_indices) == len(batch) else batch.take(first_indices)
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [row_id]
    )
