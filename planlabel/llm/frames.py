"""DataFrame helpers for adding result columns, computing prefix sums and materializing intermediate tables."""

from collections.abc import Sequence

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlabel.functions.common import ColumnOrName, evaluate_once
from planlabel.sources.scratch import materialize, ship_package

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, evaluate_once(struct_expr))
    return struct_df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def prepare_shuffle_join(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining a narrow table that grows with the corpus to the texts.

    The table is never broadcast, because its on-disk size is a poor estimate of its in-memory size. Building a hash
    table per partition also avoids sorting the texts.
    """
    return narrow_df.hint("shuffle_hash")


def join_as_struct(docs: DataFrame, results_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results_df`` on ``doc_id`` as a single struct column, which is null for unmatched documents.

    Return the joined DataFrame and the name of the struct column.
    """
    struct_col = unique_column_name(docs, "findings")
    struct_df = prepare_shuffle_join(results_df.select(F.struct("*").alias(struct_col)))
    return (
        docs.join(struct_df, F.col("doc_id") == F.col(struct_col).doc_id, "left"),
        struct_col,
    )


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to rows where that key may be skewed.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")


def with_prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    stretch: Column,
    order: Sequence[ColumnOrName],
    **values: ColumnOrName,
) -> DataFrame:
    """Add one column per entry in ``values``, holding its exclusive prefix sum within each ``group``.

    Rows are ordered by the range bucket ``stretch`` and then by ``order``. Each bucket is summed independently and
    offset by the totals of the preceding buckets, so no task has to hold an entire group.
    """
    group_key = unique_column_name(df, "group")
    bucket_key = unique_column_name(df, "stretch")
    offset_cols = {name: unique_column_name(df, f"{name}_shift") for name in values}
    keyed_df = df.withColumns(
        {group_key: F.struct(F.lit(0), *group), bucket_key: stretch}
    )

    def sum_preceding(
        value: ColumnOrName, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    keys = [group_key, bucket_key]
    offsets_df = (
        keyed_df.groupBy(*keys)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in values.items()))
        .withColumns(
            {
                name: sum_preceding(name, [group_key], [bucket_key])
                for name in offset_cols.values()
            }
        )
    )
    prefix_sums = {
        name: F.col(offset_cols[name]) + sum_preceding(value, keys, order)
        for name, value in values.items()
    }
    return (
        keyed_df.join(offsets_df, keys)
        .withColumns(prefix_sums)
        .drop(*keys, *offset_cols.values())
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and immediately delete its shuffle files, which will not be read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def broadcast_with_code[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a model or table whose size is fixed by its settings, and ship the package to the Python workers."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)
