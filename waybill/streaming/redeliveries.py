"""Deduplicate broker redeliveries in a stream, no matter how often or how late they arrive.

``dropDuplicates`` would work, but without a watermark it keeps a state entry for every record ever
seen, and it shuffles all duplicates of a record to one task. Offsets are nearly consecutive, so
this module stores a compressed bitmap per block of offsets instead. A block of 65,536 contiguous
offsets takes a few dozen bytes, small enough to retain indefinitely. Duplicates within each Arrow
batch are removed before the shuffle.
"""

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waybill.model import PARTITION_KEY

BLOCK_BITS = 16

# Pickle the UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Keep only the first delivery of each record.

    Drop the payload before calling this, as the rows are serialized to Python workers.
    """
    # Use epoch microseconds to avoid the pandas conversion to the session time zone.
    with_block_id = records.withColumns(
        {
            "kafka_timestamp": unix_micros("kafka_timestamp"),
            "_block": shiftright(col("kafka_offset"), BLOCK_BITS),
        }
    )
    return (
        with_block_id.mapInArrow(_deduplicate_within_batches, with_block_id.schema)
        .groupBy(*PARTITION_KEY, "_block")
        .applyInPandasWithState(
            _filter_unseen_offsets,
            with_block_id.schema,
            "bitmap binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("kafka_timestamp", timestamp_micros("kafka_timestamp"))
        .drop("_block")
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _filter_unseen_offsets(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(1 << BLOCK_BITS, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    for chunk in chunks:
        bit_indices, row_indices = np.unique(
            chunk["kafka_offset"] % len(seen), return_index=True
        )
        yield chunk.iloc[row_indices[seen[bit_indices] == 0]]
        seen[bit_indices] = 1
    state.update((zlib.compress(np.packbits(seen).tobytes()),))
