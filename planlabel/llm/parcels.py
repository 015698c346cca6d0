"""Shuffle large numbers of small records by packing each task's records into one row per target partition."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planlabel.llm.batches import to_binary_array, run_start_mask
from planlabel.sources.scratch import ship_package

PACKED_RECORDS_SCHEMA = "bucket int, records binary"
_COUNTER_DTYPE = np.dtype([("slot", "<u4"), ("count", "<u4")])

# Upper bound on the count for each one-byte quantization level: 0, 1, 2, then six levels per doubling.
COUNT_AT_LEVEL = np.array([0, 1, *2 ** (1 + np.arange(254) / 6)], np.float32)


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack the records into one binary row per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    payloads = to_binary_array(
        records.take(order), np.append(starts, len(order)) * records.itemsize
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), "records": payloads}
    )


def unpack_records(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack a batch of packed rows into a single array of records."""
    return np.frombuffer(b"".join(batch["records"].to_pylist()), dtype)


def count_hashes(
    df: DataFrame,
    extract_hashes: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    num_slots: int,
) -> np.ndarray:
    """Count the hashes extracted from a DataFrame, modulo ``num_slots``, quantized to levels of ``COUNT_AT_LEVEL``.

    The table uses one byte per slot regardless of input size. Colliding hashes share a counter, so counts are never
    underestimated.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(num_slots, np.uint32)
        for hashes in extract_hashes(batches):
            np.add.at(
                partial_counts, (hashes % num_slots).astype(np.intp), np.uint32(1)
            )
        used_slots = np.flatnonzero(partial_counts)
        yield pack(
            np.rec.fromarrays([used_slots, partial_counts[used_slots]], _COUNTER_DTYPE),
            used_slots % num_partitions,
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_slots // num_partitions + 1, np.int64)
        bucket = None
        for batch in batches:
            counters = unpack_records(batch, _COUNTER_DTYPE)
            bucket = batch["bucket"][:1]
            np.add.at(
                totals,
                counters["slot"] // num_partitions,
                counters["count"].astype(np.int64),
            )
        if bucket is not None:
            levels = COUNT_AT_LEVEL[:-1].searchsorted(totals).astype(np.uint8)
            yield pa.record_batch({"bucket": bucket, "records": [levels.tobytes()]})

    ship_package(df.sparkSession)
    count_levels = np.zeros((num_slots // num_partitions + 1, num_partitions), np.uint8)
    merged = (
        df.mapInArrow(count_partition, PACKED_RECORDS_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .mapInArrow(merge_counts, PACKED_RECORDS_SCHEMA)
    )
    for bucket, levels in merged.collect():
        count_levels[:, bucket] = np.frombuffer(levels, np.uint8)
    return count_levels.ravel()[:num_slots]
