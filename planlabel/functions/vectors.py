"""Column expressions for sparse vectors and class scores."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from planlabel.functions.common import ColumnOrName, named_struct

_DOUBLE_PRECISION_BITS = 53


def uniform(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(*keys), 64 - _DOUBLE_PRECISION_BITS)
        / 2.0**_DOUBLE_PRECISION_BITS
    )


def ml_vector_fields(size: int) -> Column:
    """Build the storage struct of a sparse MLlib vector from ``slots`` and ``slot_values``."""
    return named_struct(
        type=F.lit(0).cast("tinyint"),
        size=F.lit(size),
        indices="slots",
        values="slot_values",
    )


def with_ml_vector(df: DataFrame, size: int) -> DataFrame:
    """Add ``features``, a sparse MLlib vector built from ``slots`` and ``slot_values``, unless already present.

    Spark SQL has no vector constructor, but ``from_json`` can build one without leaving the JVM.
    """
    if ("features", "vector") in df.dtypes:
        return df
    fields = ml_vector_fields(size)
    json_schema = StructType([StructField("vector", VectorUDT())])
    return df.withColumn(
        "features",
        F.from_json(F.to_json(named_struct(vector=fields)), json_schema)["vector"],
    )


def softmax(scores: str, class_count: int) -> Column:
    """Compute the softmax of an array of ``class_count`` scores, subtracting the maximum to avoid overflow."""
    exp_terms = [
        f"exp({scores}[{index}] - array_max({scores}))" for index in range(class_count)
    ]
    total = " + ".join(exp_terms)
    return F.expr(f"array({', '.join(f'{term} / ({total})' for term in exp_terms)})")


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
