"""A fixed-size filter that lets scans drop most rows before a join.

Whether a 64-bit key occurs in a table is answered from its lowest bits, held
in an array of constant size however large the table is. Keys that are absent
may pass, keys that are present always do, so an exact join has to follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 22


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """Broadcast filter over a column of 64-bit keys: 4 MB at any number of keys."""
    low = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int").alias("low")
    present = np.zeros(1 << BITS, dtype=bool)
    present[keys.where(F.col(column).isNotNull()).select(low).distinct().toArrow()["low"].to_numpy()] = True
    return keys.sparkSession.sparkContext.broadcast(present)


def may_hold(present: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` may be in the table of the filter."""
    return present[(keys & np.uint64((1 << BITS) - 1)).astype(np.int64)]


def keep_held(present: Broadcast, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: the rows whose key in ``column`` may be in the table of the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(present.value, batch[column].to_numpy().view(np.uint64))))
    return run
