"""General-purpose column expression helpers that are not specific to code sheets."""

import functools
import json
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def reusable[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext, since building a large expression takes many JVM calls."""
    cached_build = functools.cache(lambda _context, *args: build(*args))
    return functools.wraps(build)(
        lambda *args: cached_build(SparkContext.getOrCreate(), *args)
    )


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote and escape a column name that may contain dots, spaces or backticks."""
    return f"`{name.replace('`', '``')}`"


def complex_literal(value: object, data_type: str = "array<string>") -> Column:
    """Build a column from a list or dict using one JSON literal. ``F.lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression exactly once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection. It can't
    push the filter below a generator, so exploding a single-element array prevents repeated evaluation.
    """
    return F.explode(F.array(expression))


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct column with the given field names."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if ``denominator`` is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month for a timezone-naive timestamp, regardless of the session time zone."""
    return F.trunc(F.to_date(timestamp), "month")
