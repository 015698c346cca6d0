"""Group near-duplicate documents with MinHash LSH.

1. Compute a signature for every document. Documents with identical shingle sets are reduced to one representative.
2. Bucket documents by signature band, and split the buckets into tiles of bounded size.
3. Compare signatures within each tile. Text is shuffled to a tile only for documents with a candidate match there.
4. Verify candidates on the full shingle sets. Each tile emits at most one edge per document, enough to connect them.
5. Compute connected components over the edges from all tiles.

A bucket too large for one tile takes two passes. The first searches only within its slices, which connects most of a
near-duplicate cluster. The second compares the outliers (documents still outside the bucket's largest component) with
all others in the bucket. No match is lost, and a huge cluster costs O(size * outliers) instead of O(size^2).
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.llm.batches import (
    rows_to_binary_array,
    get_bytes_and_offsets,
    slice_by_size,
    expand_ranges,
    compute_set_digests,
    split_batches,
)
from planlabel.llm.components import connected_components
from planlabel.llm.frames import prepare_shuffle_join, materialize_and_clean_shuffle
from planlabel.llm.minhash import MinHashSettings
from planlabel.operators.numbering import top_n_rows_per_group
from planlabel.sources.scratch import materialized, ship_package

TILE_DOCUMENTS = 256
_TILE_SHINGLES = 1 << 20
_FIRST_PASS_BUCKETS = 3
_PAIRS_PER_BATCH = 1 << 13
_SIGNATURE_BATCH_BYTES = 256 << 10


def _compute_signatures(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SIGNATURE_BATCH_BYTES):
        hashes, offsets = settings.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": compute_set_digests(hashes, offsets),
                "signature": rows_to_binary_array(settings.signatures(hashes, offsets)),
            }
        )


def _verify_signatures(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile whose signature is similar to one from another component.

    A pair that also matches in one of the tile's ``earlier_bands`` is skipped, since that band's bucket handles it.
    """
    for batch in batches:
        members = batch["members"].flatten()
        components = members.field("component").to_numpy()
        signatures = get_bytes_and_offsets(members.field("signature"))[0].reshape(
            -1, settings.size
        )
        tile_indices, positions = expand_ranges(
            0, batch["members"].value_lengths().to_numpy()
        )
        earlier_bands = batch["earlier_bands"].to_numpy()[tile_indices]
        is_candidate = np.zeros(len(members), bool)
        for rows in slice_by_size(positions, _PAIRS_PER_BATCH):
            left, right = expand_ranges(
                np.arange(rows.start, rows.stop) - positions[rows], positions[rows]
            )
            pairs = np.stack([left + rows.start, right])
            pairs = pairs[
                :,
                (components[pairs[0]] != components[pairs[1]])
                & ~is_candidate[pairs].all(axis=0),
            ]
            matches = signatures[pairs[0]] == signatures[pairs[1]]
            is_similar = np.count_nonzero(matches, axis=1) >= settings.least_agreement
            first_band = (
                matches[is_similar]
                .reshape(-1, settings.bands, settings.band_width)
                .all(axis=2)
                .argmax(axis=1)
            )
            pairs = pairs[:, is_similar]
            is_candidate[pairs[:, first_band >= earlier_bands[pairs[0]]]] = True
        columns = {
            "tile": batch["tile"].take(tile_indices),
            "doc_id": members.field("doc_id"),
            "component": components,
        }
        yield pa.record_batch(columns).filter(is_candidate)


def _merge_components(
    components: np.ndarray, shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return each tile member's component after merging components linked by a pair meeting the Jaccard threshold."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = np.cumsum(sizes) - sizes
    codes = (
        pa.array(np.concatenate(shingle_sets))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    in_current_set = np.zeros(len(codes), np.int32)
    merged = components.copy()
    for i in range(1, len(shingle_sets)):
        if (merged[:i] == merged[i]).all():
            continue
        earlier_codes, current_codes = np.split(
            codes[: starts[i] + sizes[i]], [starts[i]]
        )
        in_current_set[current_codes] = 1
        overlaps = np.add.reduceat(in_current_set[earlier_codes], starts[:i])
        in_current_set[current_codes] = 0
        is_similar = (
            overlaps * threshold.denominator
            >= (sizes[:i] + sizes[i] - overlaps) * threshold.numerator
        )
        to_merge = np.append(merged[:i][is_similar], merged[i])
        merged[np.isin(merged, to_merge)] = to_merge.min()
    return merged


def _verify_edges(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in split_batches(batches):
            hashes, offsets = settings.shingle_sets(batch["text"])
            shingle_sets = np.split(hashes, offsets[1:-1])
            yield from zip(
                batch["tile"].to_pylist(),
                batch["component"].to_pylist(),
                shingle_sets,
                strict=True,
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        threshold = Fraction(settings.threshold).limit_denominator()
        for _, tile in itertools.groupby(
            (member for member in iter_members() if len(member[2])), itemgetter(0)
        ):
            _, components, shingle_sets = zip(*tile, strict=True)
            merged = _merge_components(
                np.array(components), list(shingle_sets), threshold
            ).tolist()
            yield from {
                (old, new)
                for old, new in zip(components, merged, strict=True)
                if old != new
            }

    for edge_batch in itertools.batched(iter_edges(), _PAIRS_PER_BATCH):
        yield pa.record_batch(list(np.array(edge_batch).T), names=["node", "component"])


def _find_edges(
    tiles: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Find edges within tiles, given rows of ``tile``, ``earlier_bands``, ``doc_id`` and its current ``component``."""
    candidates = materialize_and_clean_shuffle(
        tiles.join(representatives.select("doc_id", "signature"), "doc_id")
        .repartition("tile")
        .groupBy("tile", "earlier_bands")
        .agg(
            F.collect_list(F.struct("doc_id", "component", "signature")).alias(
                "members"
            )
        )
        .mapInArrow(
            partial(_verify_signatures, settings),
            "tile bigint, doc_id bigint, component bigint",
        )
    )
    return (
        texts.join(candidates, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "component")
        .mapInArrow(partial(_verify_edges, settings), "node bigint, component bigint")
    )


def _get_bucket_members(
    representatives: DataFrame, settings: MinHashSettings, tile_documents: int
) -> DataFrame:
    """Return members of non-singleton buckets, with their ``load`` (fraction of a tile) and the bucket's ``slices``."""
    banded = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    )
    band_values = F.substring(
        "signature", F.col("band") * settings.band_width + 1, settings.band_width
    )
    load = F.greatest(
        F.lit(1 / tile_documents),
        F.least(F.col("n_shingles") / _TILE_SHINGLES, F.lit(0.5)),
    )
    members = banded.select(
        "doc_id",
        "band",
        F.xxhash64("band", band_values).alias("bucket"),
        load.alias("load"),
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("slices")
    )
    return members.join(
        materialize_and_clean_shuffle(buckets.filter("size > 1").drop("size")), "bucket"
    )


def _hash_salt(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.col(slice_count_col))


def _build_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Build a tile per small bucket and per large-bucket slice, limiting each document to a few large buckets."""
    small = members.filter("slices = 1").withColumn("earlier_bands", F.col("band"))
    large = top_n_rows_per_group(
        members.filter("slices > 1"), _FIRST_PASS_BUCKETS, ["band"], ["doc_id"]
    )
    return small.unionByName(
        large.drop("position").withColumn("earlier_bands", F.lit(0))
    ).select(
        F.xxhash64("bucket", _hash_salt("slices")).alias("tile"),
        "earlier_bands",
        "doc_id",
        F.col("doc_id").alias("component"),
    )


def _build_second_pass_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair each slice of a large bucket's outliers with itself and every lower-numbered slice.

    Slices of the bucket's largest component have negative numbers and are never paired with each other.
    """
    labeled_members = materialize_and_clean_shuffle(
        _with_component(members, components)
    )
    bucket_layout = (
        labeled_members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(load, component)) AS main"),
            F.sum("load").alias("load"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
        .withColumns(
            {
                "main_slices": F.ceil("main.load"),
                "stray_slices": F.expr("ceil(load - main.load)"),
            }
        )
        .selectExpr("bucket", "main.component AS main", "main_slices", "stray_slices")
    )
    slice_id = F.when(
        F.col("component") == F.col("main"), -1 - _hash_salt("main_slices")
    ).otherwise(_hash_salt("stray_slices"))
    partner_slices = F.sequence(
        F.when(slice_id < 0, 0).otherwise(-F.col("main_slices")),
        F.col("stray_slices") - 1,
    )
    return (
        labeled_members.join(materialize_and_clean_shuffle(bucket_layout), "bucket")
        .withColumn("partner", F.explode(partner_slices))
        .select(
            F.xxhash64(
                "bucket", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
            ).alias("tile"),
            F.col("band").alias("earlier_bands"),
            "doc_id",
            "component",
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


@materialized
def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. The similarity
    threshold is inclusive. A row with no words or a null id matches nothing and is kept. Duplicate rows get the same
    result; if one id has several texts, any of them can produce a match. ``tile_documents`` affects only how the work
    is partitioned.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize_and_clean_shuffle(
        texts.mapInArrow(
            partial(_compute_signatures, settings),
            "doc_id bigint, n_shingles bigint, digest binary, signature binary",
        )
    )
    is_eligible = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize_and_clean_shuffle(
        top_n_rows_per_group(signatures.filter(is_eligible), 1, ["doc_id"], ["digest"])
    )
    members = materialize_and_clean_shuffle(
        _get_bucket_members(representatives, settings, tile_documents)
    )
    texts = materialize_and_clean_shuffle(
        texts.join(
            prepare_shuffle_join(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    )

    components = connected_components(
        _find_edges(_build_first_pass_tiles(members), representatives, texts, settings)
    )
    large_bucket_members = members.filter("slices > 1")
    if large_bucket_members.count():
        new_edges = _find_edges(
            _build_second_pass_tiles(large_bucket_members, components),
            representatives,
            texts,
            settings,
        )
        components = connected_components(components.union(new_edges))

    digest_components = _with_component(representatives, components).select(
        "digest", "component"
    )
    ineligible_docs = signatures.filter(~is_eligible).withColumn(
        "component", F.col("doc_id")
    )
    return (
        signatures.filter(is_eligible)
        .join(digest_components, "digest")
        .unionByName(ineligible_docs)
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated on ``doc_id`` and ``text``."""
    duplicate_ids = (
        find_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])
