"""Add group totals to every row, using salting to handle skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlabel.runtime import shuffle_partitions


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], row_key: str, **measures: Column
) -> DataFrame:
    """Add a column per named measure with its sum over the row's group, counting true as 1. Keys must not be null.

    A window would put each group in one task. So would a plain join to the totals, because Spark doesn't split
    a skewed key when the other side is an aggregate on that key. Rows are therefore salted by a hash of
    ``row_key``, aggregated per salt, and joined to the totals on ``group_cols`` and salt.
    """
    salt = F.pmod(F.xxhash64(row_key), shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_salt", salt)
    totals = (
        salted.groupBy(*group_cols, "_salt")
        .agg(
            *(
                F.sum(measure.cast("long")).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(Window.partitionBy(*group_cols))
                for name in measures
            }
        )
    )
    return salted.join(totals, [*group_cols, "_salt"]).select(*df.columns, *measures)
