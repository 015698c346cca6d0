"""Column name normalization for code tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from planlabel.schema import COLUMN_BY_HEADER, STATUS

# Placeholder names that spreadsheet exports and Spark's CSV reader assign to unnamed columns.
_UNNAMED = re.compile(r"^$|Unnamed|^unnamed_\d+$|^_c\d+$")


def is_unnamed(name: str) -> bool:
    """Return whether a column name is empty or an auto-generated placeholder."""
    return bool(_UNNAMED.search(name))


def normalize_columns(
    codes: DataFrame, aliases: Mapping[str, str] = COLUMN_BY_HEADER
) -> DataFrame:
    """Trim the column names, map their aliases and drop unnamed columns. Other columns pass through.

    Raises ``ValueError`` if the status column is missing or normalization produces duplicate names.
    """
    trimmed = [name.strip() for name in codes.columns]
    names = [None if is_unnamed(name) else aliases.get(name, name) for name in trimmed]
    output_names = [name for name in names if name]
    if duplicates := sorted(
        {name for name in output_names if output_names.count(name) > 1}
    ):
        raise ValueError(
            f"Several columns mean {duplicates}. Available columns: {codes.columns}"
        )
    if STATUS not in output_names:
        raise ValueError(
            f"No column holds the coverage status. Available columns: {codes.columns}"
        )
    return codes.toDF(*(name or "_unnamed" for name in names)).drop("_unnamed")
