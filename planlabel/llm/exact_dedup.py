"""Exact deduplication using counting quotient filters.

Each partition counts short text fingerprints in one filter per shard of the fingerprint space, and the filters are
then merged by shard. A text whose fingerprint occurs once is unique. The remaining candidates are compared byte by
byte, so fingerprint collisions affect performance but not correctness.
"""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import evaluate_once
from planlabel.llm.batches import run_start_mask
from planlabel.llm.frames import prepare_skew_join, materialize_and_clean_shuffle
from planlabel.llm.quotient_filter import KEY_BITS, QuotientFilter
from planlabel.llm.text import ascii_lower, document_text
from planlabel.runtime import shuffle_partitions
from planlabel.sources.scratch import materialized, ship_package

_ROWS_PER_SHARD = 1 << 20
_FILTERS_PER_MERGE = 256


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fingerprint_arrays = [
        batch["fingerprint"].to_numpy() for batch in batches if len(batch)
    ]
    if fingerprint_arrays:
        shards, keys = np.divmod(
            np.sort(np.concatenate(fingerprint_arrays)), 1 << KEY_BITS
        )
        starts = np.flatnonzero(run_start_mask(shards))
        filters = [
            QuotientFilter.of(shard_keys).to_bytes()
            for shard_keys in np.split(keys, starts[1:])
        ]
        yield pa.record_batch(
            {"shard": shards[starts].astype(np.int32), "filter": filters}
        )


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in itertools.groupby(rows, itemgetter("shard")):
        merged: list[QuotientFilter] = []
        for chunk in itertools.batched(shard_rows, _FILTERS_PER_MERGE):
            merged = [
                QuotientFilter.merged(
                    [
                        *merged,
                        *(QuotientFilter.from_bytes(row["filter"]) for row in chunk),
                    ]
                )
            ]
        keys, counts = merged[0].items()
        yield pa.record_batch({"fingerprint": shard << KEY_BITS | keys[counts > 1]})


def _find_duplicate_fingerprints(hashed_docs: DataFrame, num_shards: int) -> DataFrame:
    """Return fingerprints that occur more than once. Counts are pre-aggregated per partition before the shuffle."""
    ship_package(hashed_docs.sparkSession)
    return (
        hashed_docs.select("fingerprint")
        .mapInArrow(_build_filters, "shard int, filter binary")
        .repartitionById(num_shards, "shard")
        .mapInArrow(_merge_filters, "fingerprint bigint")
    )


@materialized
def find_exact_copies(docs: DataFrame, key_bits: int = KEY_BITS) -> DataFrame:
    """Group documents with identical ASCII-lowercased text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the digest of the lowercased text)
    for every row. Null and empty texts form one group. Duplicate rows are counted individually and get the same result.
    Null ids sort first. Lowering ``key_bits`` causes more byte-by-byte comparisons but doesn't change the result.
    """
    if not 0 < key_bits <= KEY_BITS:
        raise ValueError(f"key_bits must be between 1 and {KEY_BITS}")
    num_shards = max(
        shuffle_partitions(docs.sparkSession), docs.count() // _ROWS_PER_SHARD
    )
    text_hash = F.xxhash64("body")
    hashed_docs = docs.select(
        "doc_id",
        evaluate_once(ascii_lower(document_text()).cast("binary")).alias("body"),
    ).withColumn(
        "fingerprint",
        F.shiftleft(F.pmod(text_hash, num_shards << key_bits), KEY_BITS - key_bits),
    )
    duplicate_fingerprints = materialize_and_clean_shuffle(
        _find_duplicate_fingerprints(hashed_docs, num_shards)
    ).withColumn("suspect", F.lit(True))
    flagged_docs = materialize_and_clean_shuffle(
        hashed_docs.withColumn("text_sha256", F.sha2("body", 256))
        .join(duplicate_fingerprints, "fingerprint", "left")
        .withColumn("body", F.when(F.col("suspect"), F.col("body")))
    )

    unique_docs = flagged_docs.filter("suspect IS NULL").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    candidates = flagged_docs.filter("suspect")
    groups = candidates.groupBy("fingerprint", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    results = candidates.join(
        prepare_skew_join(groups), ["fingerprint", "body"]
    ).unionByName(unique_docs)
    return results.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Return one copy of each row kept by ``find_exact_copies``. Null-id rows only deduplicate against each other."""
    duplicate_ids = find_exact_copies(docs).filter("NOT kept").select("doc_id")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])
