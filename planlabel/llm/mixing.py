"""Curriculum-based mixing of training data sources.

Training time runs from 0 to 1. Each source has a piecewise linear schedule, defined by weights at evenly spaced knots.
The schedule's full integral is the source's overall weight in the mix, and its integral up to a given time determines
the source's cumulative demand in words. Each source meets that demand with its documents in a seeded random order,
repeated for each additional epoch. A copy of a document is scheduled when cumulative demand reaches its middle word.
Inverting the integral gives that time, which is the copy's position. Sorting by position interleaves the sources.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import named_struct
from planlabel.llm.frames import (
    materialize_and_clean_shuffle,
    unique_column_name,
    expand_struct,
    with_prefix_sums,
)
from planlabel.llm.text import document_text, bind_once, word_count
from planlabel.runtime import shuffle_partitions
from planlabel.sources.tables import collect_lookup_table, create_local_dataframe

Schedule = Sequence[float]

_RANGES_PER_PARTITION = 8
_FILE_RANGE_BITS = 10
_DEMAND_SCHEMA = "source string, size bigint, target double, weights array<double>, integrals array<double>"


@dataclass(frozen=True)
class Curriculum:
    """Settings for the training data mix.

    ``schedules`` maps sources to their schedules; unlisted sources are excluded. A list of schedules is instead
    assigned round-robin to the sources, sorted by code point with null last. The mix targets ``total_share`` times the
    corpus word count and includes each document at most ``max_epochs`` times.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    total_share: float = 1.0
    max_epochs: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        schedules = (
            self.schedules.values()
            if isinstance(self.schedules, Mapping)
            else self.schedules
        )
        if not schedules or any(
            len(schedule) < 2 or min(schedule) < 0 for schedule in schedules
        ):
            raise ValueError(
                "A curriculum needs schedules, each with two or more weights and none below 0"
            )
        if self.total_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A curriculum needs a share of 0 or more and at least one epoch"
            )

    def schedules_of(self, sources: Sequence[str | None]) -> list[Schedule]:
        """Return the schedule for each source. ``sources`` must already be sorted."""
        if isinstance(self.schedules, Mapping):
            return [self.schedules.get(source, (0, 0)) for source in sources]
        return list(itertools.islice(itertools.cycle(self.schedules), len(sources)))


def integrate(schedule: Schedule) -> list[float]:
    """Return the cumulative integral of a schedule at each knot, using the trapezoidal rule."""
    areas = (
        (left + right) / 2 / (len(schedule) - 1)
        for left, right in itertools.pairwise(schedule)
    )
    return list(itertools.accumulate(areas, initial=0.0))


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, capping each allocation at its limit and redistributing the excess by weight."""
    active_indices = (index for index, weight in enumerate(weights) if weight > 0)
    saturation_order = sorted(
        active_indices, key=lambda index: limits[index] / weights[index]
    )
    remaining_weights = list(
        itertools.accumulate(weights[index] for index in reversed(saturation_order))
    )
    allocations = [0.0] * len(weights)
    for index in saturation_order:
        allocations[index] = float(
            min(limits[index], total * weights[index] / remaining_weights.pop())
        )
        total -= allocations[index]
    return allocations


def _compute_source_demands(sized_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one demand row per source. The number of sources is checked, so the result is safe to broadcast."""
    totals_df = sized_df.groupBy("source").agg(F.sum("size"))
    rows = sorted(
        collect_lookup_table(totals_df, "sources"),
        key=lambda row: (row.source is None, row.source),
    )
    schedules = curriculum.schedules_of([source for source, _ in rows])
    sizes = [size for _, size in rows]
    targets = allocate_by_weight(
        curriculum.total_share * sum(sizes),
        [integrate(schedule)[-1] for schedule in schedules],
        [curriculum.max_epochs * size for size in sizes],
    )
    demands = [
        (*row, target, list(schedule), integrate(schedule))
        for row, target, schedule in zip(rows, targets, schedules, strict=True)
    ]
    return create_local_dataframe(sized_df.sparkSession, demands, _DEMAND_SCHEMA)


def _invert_cumulative_demand(word_offset: Column, demand: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches ``word_offset``.

    The schedule's integral is quadratic between adjacent knots.
    """
    num_segments = F.size(demand.weights) - 1
    target_area = word_offset / demand.target * demand.integrals[num_segments]

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = (target_area - demand.integrals[segment]) * num_segments
        weight = demand.weights[segment]
        slope = demand.weights[segment + 1] - demand.weights[segment]
        sqrt_discriminant = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
        )
        return (
            segment
            + F.coalesce(
                F.try_divide(2 * remaining_area, weight + sqrt_discriminant), F.lit(0.0)
            )
        ) / num_segments

    return bind_once(
        F.size(
            F.filter(
                F.slice(demand.integrals, 2, num_segments - 1),
                lambda integral: integral <= target_area,
            )
        ),
        solve_in_segment,
    )


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Plan how often and when each document is used in training. Return every row once, with these columns added:

    - ``size`` and ``source_size``: the word counts of the document and of its source;
    - ``target``: the source's target word count in the mix;
    - ``positions``: the training times of the document's copies, in ascending order;
    - ``taken``: the total word count of those copies.

    Each source deviates from its target by at most half a document. Null is treated as a regular source. Documents
    with no words are never selected. Rows with null or duplicate ids are treated as separate documents; the order of
    identical rows does not matter. The plan depends on the seed and the data, not on partitioning or row order. Inputs
    with more than 200,000 sources are rejected.
    """
    sized_df = docs.withColumn("size", word_count(document_text()))
    hash_col, offset_col, demand_col = (
        unique_column_name(docs, base_name) for base_name in ("lot", "before", "demand")
    )
    bucket_bits = (
        shuffle_partitions(docs.sparkSession) * _RANGES_PER_PARTITION
    ).bit_length()
    offsets_df = with_prefix_sums(
        sized_df.withColumn(
            hash_col, F.xxhash64(F.lit(curriculum.seed), "doc_id", "text")
        ),
        group=["source"],
        stretch=F.shiftright(hash_col, 64 - bucket_bits),
        order=[hash_col, "doc_id", "size"],
        **{offset_col: "size"},
    )
    demands_df = F.broadcast(
        _compute_source_demands(sized_df, curriculum).select(
            F.struct("*").alias(demand_col)
        )
    )
    demand, size = F.col(demand_col), F.col("size")
    epochs = F.sequence(F.lit(0), F.lit(curriculum.max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * demand.size + F.col(offset_col) + size / 2
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint < demand.target)
    )
    plan = named_struct(
        source_size=demand.size,
        target=demand.target,
        taken=size * F.size(selected_midpoints),
        positions=F.transform(
            selected_midpoints,
            lambda midpoint: _invert_cumulative_demand(midpoint, demand),
        ),
    )
    joined_df = offsets_df.join(demands_df, F.col("source").eqNullSafe(demand.source))
    return expand_struct(joined_df, plan).drop(hash_col, offset_col, demand_col)


def build_training_order(plan_df: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per document copy, globally sorted by ``position`` and then ``doc_id``."""
    return (
        plan_df.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def with_sequence_no(df: DataFrame) -> DataFrame:
    """Add ``sequence_no``, each row's zero-based index in the sorted Parquet table it is read from.

    Spark writes a sorted DataFrame to part files numbered in sort order, but reads them back ordered by size. The
    original order is recovered from per-file row counts. Rows not read directly from Parquet files get null.
    """
    file_col, row_index_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("file", "row", "before")
    )
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.withColumns(
            {file_col: metadata.file_path, row_index_col: metadata.row_index}
        )
    except AnalysisException:
        return df.withColumn("sequence_no", F.lit(None).cast("long"))
    row_counts_df = materialize_and_clean_shuffle(
        indexed_df.groupBy(file_col).agg((F.max(row_index_col) + 1).alias("rows"))
    )
    part_no = F.coalesce(
        F.regexp_extract(file_col, r"/part-(\d+)[^/]*$", 1).try_cast("long"), F.lit(0)
    )
    offsets_df = with_prefix_sums(
        row_counts_df,
        [],
        F.shiftright(part_no, _FILE_RANGE_BITS),
        [part_no, file_col],
        **{offset_col: "rows"},
    )
    numbered_df = indexed_df.join(
        materialize_and_clean_shuffle(offsets_df.drop("rows")), file_col
    ).withColumn("sequence_no", F.col(offset_col) + F.col(row_index_col))
    return numbered_df.drop(file_col, row_index_col, offset_col)
