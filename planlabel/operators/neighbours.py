"""k-nearest neighbour search over feature vectors, using blocking to avoid an all-pairs comparison.

A vector is a non-negative text component with norm 1 (or 0), followed by three one-hot categories. The squared
distance between two vectors is therefore ``text distance + 2 * differing categories``, and the text distance is
at most 2. A record with fewer differing categories is never farther away than one with more.

Each record therefore belongs to eight blocking *groups*, one per subset of its categories. A group's *tier* is
its number of wildcard categories. A record is queried only up to the first tier at which one of its groups has
enough candidates. Larger datasets reach that point at lower tiers.

Groups are split into bounded-size *tiles*, which Spark distributes across tasks. Each tile takes a few matrix
multiplications and returns only the top k candidates per query. Duplicate vectors are queried only once.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlabel.functions.vectors import uniform
from planlabel.operators.features import CATEGORY_KINDS
from planlabel.operators.numbering import top_n_rows_per_group, with_position
from planlabel.operators.totals import with_group_totals
from planlabel.runtime import task_count
from planlabel.sources.scratch import (
    materialize,
    materialize_partitions,
    materialized,
    ship_package,
)

TILE_ROWS = 1024
# A grid replicates candidates for each row of tiles and queries for each column, so it uses larger tiles.
_GRID_SPAN = 32
_NUM_CATEGORY_KINDS = len(CATEGORY_KINDS)
_HASHES_PER_ORDER = 6
_BUNDLES_PER_TASK = 16
_DISTANCE_SCALE = 10**9
_RECORD_KEY = ["pool", "record_id"]
_NEIGHBOUR_SCHEMA = (
    "pool int, record_id bigint, squared_distance double, neighbour_id bigint"
)


@materialized
def nearest_neighbours(
    points: DataFrame,
    count: int,
    exact: bool = True,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find up to ``count`` nearest neighbours for each record within its pool, excluding the record itself.

    ``points`` has an int ``pool``, ``record_id`` and a vector with all three categories. The result has
    ``pool``, ``record_id`` and ``neighbours``: structs of ``squared_distance`` (to 9 decimals) and
    ``neighbour_id``, nearest first.

    Exact search is quadratic within a group that has many queries. With ``exact=False``, such a group is instead
    sorted in several MinHash orderings that place similar texts together, and each query searches its own tile in
    every ordering. Two neighbours are less likely to share a tile as the tile count grows, so the number of
    orderings scales with its cube root. A group still uses exact search if it has no more query tiles than
    orderings. This applies to the broadest groups, where only a few rare records are queried.
    """
    ship_package(points.sparkSession)
    top_k = count + 1
    fingerprint = F.struct(
        F.xxhash64("slots", "slot_values"), F.xxhash64("slot_values", "slots")
    )
    hashed_df = points.select(
        *_RECORD_KEY, "slots", "slot_values", fingerprint.alias("vector")
    )
    capped_df = materialize(
        top_n_rows_per_group(hashed_df, top_k, ["record_id"], ["pool", "vector"])
    )

    cell_key = F.struct(
        "pool",
        F.slice("slots", -_NUM_CATEGORY_KINDS, _NUM_CATEGORY_KINDS).alias("categories"),
    )
    keyed_df = capped_df.withColumn("cell", cell_key)
    layout = (
        F.lit("grid")
        if exact
        else F.expr("if(searcher_tiles <= orders, 'grid', 'sorted')")
    )
    groups_df = _get_search_groups(keyed_df, top_k, tile_rows).withColumn(
        "layout", layout
    )
    groups = materialize_partitions(groups_df, "layout", ("grid", "sorted"))

    def get_members(layout: str) -> DataFrame:
        return keyed_df.join(groups[layout], "cell").withColumn(
            "searches", F.expr("searches AND position = 1")
        )

    assignments_df = _build_exact_tiles(get_members("grid"))
    if not groups["sorted"].isEmpty():
        assignments_df = assignments_df.union(
            _build_approximate_tiles(get_members("sorted"), seed)
        )

    grid_counts_df = groups["grid"].selectExpr(
        "records * (searcher_tiles + if(searches, member_tiles, 0)) AS seats"
    )
    num_rows = (
        grid_counts_df.union(groups["sorted"].selectExpr("records * 2 * orders"))
        .agg(F.sum("seats"))
        .first()[0]
    )
    num_tasks = task_count(
        points.sparkSession, num_rows or 0, least_per_task=5_000, most_per_task=500_000
    )
    candidates_df = (
        assignments_df.withColumn(
            "bundle", F.pmod("tile", num_tasks * _BUNDLES_PER_TASK)
        )
        .repartition(num_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(
            lambda batch: _search_tiles(batch, top_k, tile_rows), _NEIGHBOUR_SCHEMA
        )
    )
    nearest_df = _select_nearest_neighbours(candidates_df, top_k).join(
        capped_df.select(*_RECORD_KEY, "vector"), _RECORD_KEY
    )
    neighbour_filter = "n.neighbour_id != record_id AND array_position(best.neighbour_id, n.neighbour_id) = i + 1"
    return hashed_df.join(nearest_df.drop("record_id"), ["pool", "vector"]).selectExpr(
        *_RECORD_KEY,
        f"slice(filter(best, (n, i) -> {neighbour_filter}), 1, {count}) AS neighbours",
    )


def _get_search_groups(keyed_df: DataFrame, top_k: int, tile_rows: int) -> DataFrame:
    """Return each ``cell``'s groups that have queries, with their sizes and whether the cell ``searches`` them.

    Records with the same three categories belong to the same groups, so this operates on per-cell counts.
    """
    group_exprs = []
    for wildcard_mask in itertools.product((False, True), repeat=_NUM_CATEGORY_KINDS):
        key_parts = (
            "-1" if is_wildcard else f"cell.categories[{i}]"
            for i, is_wildcard in enumerate(wildcard_mask)
        )
        group_exprs.append(
            f"struct({sum(wildcard_mask)}, array(cell.pool, {', '.join(key_parts)}))"
        )
    counts_df = keyed_df.groupBy("cell").agg(
        F.count("*").alias("records"), F.expr("count_if(position = 1) AS vectors")
    )
    memberships_df = counts_df.selectExpr(
        "*", f"inline(array({', '.join(group_exprs)})) AS (tier, group)"
    )

    sufficient_tier = F.expr(f"if(size >= {top_k}, tier, {_NUM_CATEGORY_KINDS})")
    group_sizes_df = (
        with_group_totals(memberships_df, ["group"], "cell", size=F.col("records"))
        .filter(f"size > 1 OR tier = {_NUM_CATEGORY_KINDS}")
        .withColumn(
            "searches",
            F.col("tier") <= F.min(sufficient_tier).over(Window.partitionBy("cell")),
        )
    )
    query_counts_df = with_group_totals(
        group_sizes_df, ["group"], "cell", searchers=F.expr("if(searches, vectors, 0)")
    )
    return query_counts_df.filter("searchers > 0").selectExpr(
        *("cell", "records", "group", "size", "searches"),
        f"ceil(size / {tile_rows}) AS member_tiles",
        f"ceil(searchers / {tile_rows}) AS searcher_tiles",
        "ceil(4 * cbrt(member_tiles)) - 3 AS orders",
        f"ceil(searcher_tiles / {_GRID_SPAN}) AS grid_rows",
        f"ceil(member_tiles / {_GRID_SPAN}) AS grid_columns",
    )


def _seats(members: DataFrame, as_member: str, as_searcher: str) -> DataFrame:
    """Explode each record into tile assignments: one row per tile as a candidate and one per tile as a query."""
    candidate_tiles = f"transform({as_member}, tile -> struct(tile, false AS searches))"
    query_tiles = f"transform(if(searches, {as_searcher}, array()), tile -> struct(tile, true AS searches))"
    assignments = (
        f"inline(concat({candidate_tiles}, {query_tiles})) AS (tile, searches)"
    )
    return members.selectExpr(*_RECORD_KEY, "slots", "slot_values", assignments)


def _build_exact_tiles(members: DataFrame) -> DataFrame:
    """Partition each group into a grid so that every query-candidate pair appears in exactly one tile."""
    row = "pmod(xxhash64(record_id), grid_rows)"
    column = "pmod(xxhash64(record_id), grid_columns)"
    return _seats(
        members,
        as_member=f"transform(sequence(0, grid_rows - 1), r -> xxhash64(group, r, {column}))",
        as_searcher=f"transform(sequence(0, grid_columns - 1), c -> xxhash64(group, {row}, c))",
    )


def _weighted_minhash(seed: int, draw: Column) -> Column:
    """Compute a weighted MinHash of the text features. Texts that share more weight are more likely to collide."""

    def sample_exponential(slot: Column, index: Column) -> Column:
        sample = -F.log1p(-uniform(F.lit(seed), "order", draw, slot))
        return F.struct(
            (sample / F.pow(F.get("slot_values", index), 2)).alias("time"),
            slot.alias("slot"),
        )

    return F.array_min(
        F.transform(
            F.slice("slots", 1, F.size("slots") - _NUM_CATEGORY_KINDS),
            sample_exponential,
        )
    )["slot"]


def _build_approximate_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Sort each group by independent MinHash signatures and split each ordering into equal-sized tiles."""
    hash_indices = F.sequence(F.lit(1), F.lit(_HASHES_PER_ORDER))
    exploded_df = members.withColumn("order", F.explode(F.sequence(F.lit(1), "orders")))
    signatures_df = exploded_df.withColumn(
        "signature", F.transform(hash_indices, partial(_weighted_minhash, seed))
    )
    numbered_df = with_position(
        signatures_df, ["signature", "record_id"], ["group", "order"]
    ).drop("signature")
    tile_expr = "array(xxhash64(group, order, floor(position / size * member_tiles)))"
    return _seats(numbered_df, as_member=tile_expr, as_searcher=tile_expr)


def _search_tiles(batch: pa.Table, top_k: int, chunk_size: int) -> pa.Table:
    """Find the ``top_k`` nearest candidates in the same tile for each query in a batch of tiles."""
    table = batch.sort_by(
        [(key, "ascending") for key in ("pool", "tile", "searches", "record_id")]
    )
    pools, tiles, is_query, ids = (
        table[key].to_numpy() for key in ("pool", "tile", "searches", "record_id")
    )
    slot_lists = table["slots"].combine_chunks()
    offsets = slot_lists.offsets.to_numpy()
    slots = slot_lists.values.to_numpy()
    values = table["slot_values"].combine_chunks().values.to_numpy()
    row_indices = np.repeat(np.arange(len(table)), np.diff(offsets))
    sq_norms = np.bincount(row_indices, values * values, len(table))
    slot_to_column = np.zeros(slots.max() + 1, np.intp)

    def split_range(start: int, end: int) -> list[slice]:
        return [
            slice(first, min(first + chunk_size, end))
            for first in range(start, end, chunk_size)
        ]

    def to_dense(rows: slice, width: int) -> np.ndarray:
        entries = slice(offsets[rows.start], offsets[rows.stop])
        matrix = np.zeros((rows.stop - rows.start, width + 1))
        matrix[row_indices[entries] - rows.start, slot_to_column[slots[entries]]] = (
            values[entries]
        )
        return matrix[:, 1:]

    tile_bounds = np.flatnonzero(
        np.r_[True, (pools[1:] != pools[:-1]) | (tiles[1:] != tiles[:-1]), True]
    )
    query_indices, distances, neighbour_indices = (
        [np.empty(0, np.int64)] for _ in range(3)
    )
    for start, end in itertools.pairwise(tile_bounds.tolist()):
        num_candidates = end - start - int(np.count_nonzero(is_query[start:end]))
        for queries in split_range(start + num_candidates, end):
            # Only slots used by the queries affect the dot product. The rest map to column 0, which is dropped.
            active_slots = np.unique(
                slots[offsets[queries.start] : offsets[queries.stop]]
            )
            slot_to_column[active_slots] = np.arange(1, len(active_slots) + 1)
            query_matrix = to_dense(queries, len(active_slots))
            best = np.empty((len(query_matrix), 0), np.int64)
            for chunk in split_range(start, start + num_candidates):
                sq_dist = (
                    sq_norms[queries, None]
                    + sq_norms[chunk]
                    - 2 * (query_matrix @ to_dense(chunk, len(active_slots)).T)
                )
                # Pack the rounded distance and candidate position into one integer, so the lowest ID breaks ties.
                positions = np.arange(chunk.start - start, chunk.stop - start)
                best = np.hstack(
                    [
                        best,
                        np.rint(sq_dist * _DISTANCE_SCALE).astype(np.int64)
                        * num_candidates
                        + positions,
                    ]
                )
                if best.shape[1] > top_k:
                    best.partition(top_k - 1, axis=1)
                    best = best[:, :top_k]
            slot_to_column[active_slots] = 0
            scaled_distances, positions = np.divmod(
                best.ravel(), max(num_candidates, 1)
            )
            query_indices.append(
                np.arange(queries.start, queries.stop).repeat(best.shape[1])
            )
            distances.append(scaled_distances)
            neighbour_indices.append(start + positions)

    query_rows = np.concatenate(query_indices)
    return pa.table(
        {
            "pool": pools[query_rows],
            "record_id": ids[query_rows],
            "squared_distance": np.concatenate(distances) / _DISTANCE_SCALE,
            "neighbour_id": ids[np.concatenate(neighbour_indices)],
        }
    )


def _select_nearest_neighbours(candidates_df: DataFrame, top_k: int) -> DataFrame:
    """Merge each query's nearest candidates across tiles into a sorted ``best`` array.

    Two tiles may round the same pair's distance differently, so ``2 * top_k`` entries are kept.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(*_RECORD_KEY).orderBy("squared_distance", "neighbour_id")
    )
    return (
        candidates_df.withColumn("place", rank)
        .filter(f"place <= {2 * top_k}")
        .groupBy(*_RECORD_KEY)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(squared_distance, neighbour_id))) AS best"
            )
        )
    )
