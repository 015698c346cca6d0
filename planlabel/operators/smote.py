"""Oversample minority classes with synthetic records (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, 2002).

Multiple datasets, keyed by ``trial``, are processed together. Each is balanced using only its own records.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import complex_literal
from planlabel.functions.vectors import uniform
from planlabel.operators.neighbours import nearest_neighbours
from planlabel.operators.numbering import with_shuffled_position
from planlabel.runtime import task_count
from planlabel.settings import TrainingSettings

ClassSizes = Mapping[int, Mapping[int, int]]
"""Record counts by trial and label. Empty classes have no entry."""

_POOLS_SCHEMA = (
    "array<struct<pool int, trial int, label int, size bigint, shortfall bigint>>"
)


def _minority_pools(sizes: ClassSizes) -> list[dict[str, int]]:
    """Return a numbered sampling pool for each class smaller than its trial's majority class."""
    classes = [
        {
            "trial": trial,
            "label": label,
            "size": size,
            "shortfall": max(size_by_label.values()) - size,
        }
        for trial, size_by_label in sorted(sizes.items())
        for label, size in sorted(size_by_label.items())
    ]
    return [
        {"pool": pool_id, **class_stats}
        for pool_id, class_stats in enumerate(classes)
        if class_stats["shortfall"]
    ]


def minority_records(records: DataFrame, sizes: ClassSizes) -> DataFrame:
    """Return the minority-class records with their class's ``pool`` ID."""
    pool_id_by_class = {
        f"{pool['trial']}/{pool['label']}": pool["pool"]
        for pool in _minority_pools(sizes)
    }
    pool_id = F.try_element_at(
        complex_literal(pool_id_by_class, "map<string,int>"),
        F.concat_ws("/", "trial", "label"),
    )
    return records.withColumn("pool", pool_id).filter("pool IS NOT NULL")


def draw_parents(
    records: DataFrame, sizes: ClassSizes, settings: TrainingSettings
) -> DataFrame:
    """Sample enough parent pairs to oversample every class to the size of its trial's majority class.

    ``records`` has ``trial``, ``label``, ``record_id`` and a vector. Each numbered ``draw`` samples a base record
    (``record_id``) from the class, a ``neighbour_id`` from its nearest neighbours in that class, and an interpolation
    ``fraction``. In a single-record class, the record is its own neighbour.
    """
    spark = records.sparkSession
    pools = _minority_pools(sizes)
    minority = minority_records(records, sizes)
    neighbours = nearest_neighbours(
        minority, settings.neighbours, exact=False, seed=settings.seed
    )
    base_records = with_shuffled_position(
        minority.select("pool", "record_id"), "record_id", ["pool"], settings.seed
    )

    max_draws = max((pool["shortfall"] for pool in pools), default=0)
    num_partitions = task_count(
        spark, max_draws * len(pools), least_per_task=100_000, most_per_task=10_000_000
    )
    random_columns = {
        name: uniform(F.lit(settings.seed), F.lit(name), "trial", "label", "draw")
        for name in ("base_lot", "neighbour_lot", "fraction")
    }
    sampled_neighbour = (
        "get(neighbours, int(neighbour_lot * size(neighbours))).neighbour_id"
    )
    return (
        spark.range(max_draws, numPartitions=num_partitions)
        .select(
            F.col("id").alias("draw"), F.inline(complex_literal(pools, _POOLS_SCHEMA))
        )
        .filter("draw < shortfall")
        .withColumns(random_columns)
        .withColumn("position", F.expr("bigint(base_lot * size)"))
        .join(
            base_records.join(neighbours, ["pool", "record_id"]), ["pool", "position"]
        )
        .selectExpr(
            "trial",
            "label",
            "draw",
            "record_id",
            f"coalesce({sampled_neighbour}, record_id) AS neighbour_id",
            "fraction",
        )
    )


def with_blended_vectors(draws: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add each draw's interpolated vector, computed element-wise as ``base + fraction * (neighbour - base)``."""
    vector_map = "map_from_arrays(slots, slot_values)"
    interpolated = "map_zip_with(base, neighbour, (slot, b, n) -> nvl(b, 0D) + fraction * (nvl(n, 0D) - nvl(b, 0D)))"
    return (
        draws.join(
            vectors.selectExpr("record_id", f"{vector_map} AS base"), "record_id"
        )
        .join(
            vectors.selectExpr(
                "record_id AS neighbour_id", f"{vector_map} AS neighbour"
            ),
            "neighbour_id",
        )
        .withColumn(
            "entries",
            F.expr(
                f"sort_array(filter(map_entries({interpolated}), entry -> entry.value != 0))"
            ),
        )
        .selectExpr(
            *draws.columns, "entries.key AS slots", "entries.value AS slot_values"
        )
    )
