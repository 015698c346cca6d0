"""Read code sheets from CSV files or Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.operators.columns import normalize_columns
from planlabel.sources import filesystem
from planlabel.sources.csv_tables import CSV_FILE_OPTIONS, read_csv_table
from planlabel.sources.tables import spread
from planlabel.sources.versions import resolve_input


def _is_csv_input(spark: SparkSession, path: str) -> bool:
    names = (name.lower() for name, _ in filesystem.iter_data_files(spark, path))
    return next(
        (name for name in names if name.endswith((".csv", ".parquet"))), ".csv"
    ).endswith(".csv")


def to_deliveries(files_df: DataFrame, listing_df: DataFrame, root: str) -> DataFrame:
    """Add a ``file_id`` and a ``file_name`` (the path relative to ``root``) to rows from Spark's ``binaryFile`` source.

    Files directly in ``root`` with names like ``123.csv`` or ``123__codes.csv`` use the numeric prefix as their ID. All
    other files use a hash of ``file_name``. The source skips zero-byte files, so these are recovered from
    ``listing_df``, which holds the ``uri`` of every file.
    """
    path = F.regexp_replace(
        F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))), "^([^:]+):///", "$1:/"
    )
    empty_files_df = listing_df.select(path.alias("path")).join(
        files_df.select("path"), "path", "left_anti"
    )
    all_files_df = files_df.select("path", "length", "content").union(
        empty_files_df.select("path", F.lit(0), F.lit(b""))
    )
    relative_path = F.substr(
        "path", F.lit(len(filesystem.qualify_path(files_df.sparkSession, root)) + 2)
    )
    file_name = F.coalesce(
        F.nullif(relative_path, F.lit("")), F.substring_index("path", "/", -1)
    )
    parsed_id = F.regexp_extract(
        file_name, r"^(-?\d+)(?:__[^/]*|\.(?i:csv))$", 1
    ).try_cast("bigint")
    file_id = F.coalesce(parsed_id, F.xxhash64(file_name)).alias("file_id")
    return all_files_df.select(
        file_id,
        file_name.alias("file_name"),
        F.col("length").alias("byte_count"),
        "content",
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per source file, with ``file_id``, ``file_name``, ``byte_count`` and ``content``.

    ``path`` is a CSV file, a folder of CSV files, or a Parquet archive with the ``code_files`` schema. Raises
    ``FileNotFoundError`` if the path is missing, and ``ValueError`` if two file names resolve to the same ID.
    """
    path = resolve_input(spark, path)
    if not _is_csv_input(spark, path):
        archive_df = spark.read.parquet(path)
        return spread(
            archive_df.selectExpr(
                "file_id", "file_name", "length(content) AS byte_count", "content"
            ),
            path,
        )
    files_df = spark.read.format("binaryFile").options(**CSV_FILE_OPTIONS).load(path)
    deliveries_df = to_deliveries(files_df, filesystem.listed_files(files_df), path)
    names_df = deliveries_df.groupBy("file_id").agg(
        F.min("file_name").alias("one"), F.max("file_name").alias("other")
    )
    if collision := names_df.filter("one != other").first():
        raise ValueError(
            f"{collision.one} and {collision.other} both claim the id {collision.file_id}"
        )
    return deliveries_df


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet or CSV files as one table of codes, normalizing column names and keeping any extra columns.

    Unlike ``read_deliveries``, this treats the files as parts of one table, so any invalid file raises ``ValueError``.
    A missing status column also raises ``ValueError``.
    """
    path = resolve_input(spark, path)
    return (
        read_csv_table(spark, path)
        if _is_csv_input(spark, path)
        else normalize_columns(spark.read.parquet(path))
    )
