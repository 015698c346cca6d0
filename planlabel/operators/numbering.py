"""Distributed row numbering for large or skewed groups.

``row_number()`` sorts each group in a single task, and one class alone holds 40% of all records. These
operators split the sort order into ranges, number the rows of each range in parallel and offset them by the
total row count of the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlabel.functions.common import ColumnOrName
from planlabel.runtime import shuffle_partitions
from planlabel.sources.scratch import materialize

_RANGES_PER_PARTITION = 8


def _range_offset(group_cols: Sequence[str]) -> Column:
    return F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    ) - F.col("_rows")


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group. ``order_by`` must not have ties."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    helper_cols = {
        "_group": F.struct(F.lit(0), *group_cols),
        "_stretch": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the partition and row IDs before deriving anything from them.
    indexed_df = materialize(sorted_df.withColumns(helper_cols))
    offsets_df = (
        indexed_df.groupBy("_group", "_stretch")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_group",
            "_stretch",
            (_range_offset(["_group"]) - F.col("_first")).alias("_shift"),
        )
    )
    numbered_df = indexed_df.join(offsets_df, ["_group", "_stretch"]).withColumn(
        "position", F.expr("_serial + _shift")
    )
    return numbered_df.drop(*helper_cols, "_shift")


def with_shuffled_position(
    df: DataFrame, key: str, group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add ``group_size`` and ``position``, the zero-based row number in a pseudo-random ordering of each group.

    The ordering depends only on the seed and the unique ``key``, not on partitioning. Ranges are defined by
    the leading bits of a hash, so they are balanced by construction. Group keys must not be null.
    """
    range_bits = (
        shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION
    ).bit_length()
    key_hash = F.xxhash64(F.lit(seed), key)
    range_cols = [*group_cols, "_stretch"]
    bucketed_df = df.withColumn("_stretch", F.shiftright(key_hash, 64 - range_bits))
    offsets_df = (
        bucketed_df.groupBy(*range_cols)
        .agg(F.count("*").alias("_rows"))
        .select(
            *range_cols,
            _range_offset(group_cols).alias("_shift"),
            F.sum("_rows").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )
    return (
        bucketed_df.withColumn(
            "_serial",
            F.row_number().over(Window.partitionBy(*range_cols).orderBy(key_hash, key)),
        )
        .join(offsets_df, range_cols)
        .withColumn("position", F.expr("_shift + _serial - 1"))
        .drop("_stretch", "_serial", "_shift")
    )


def top_n_rows(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by ``order_by``, with a one-based ``position``.

    Each task keeps only its local top ``n`` rows, which avoids a full sort.
    """
    entry = F.struct(F.struct(*order_by), F.struct("*").alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .selectExpr("pos + 1 AS position", "col.row.*")
    )


def top_n_rows_per_group(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName], group_cols: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position``.

    For small ``n``, Spark pushes the row number limit down to each map task, so large groups are pruned
    before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")
