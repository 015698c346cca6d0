"""Scratch storage in the cluster's shared checkpoint folder, where data survives executor loss."""

import functools
import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from planlabel.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_ship_package_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder from ``spark.checkpoint.dir`` or the SparkContext. Required outside local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="planlabel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder scoped to the enclosing ``temporary_tables`` block, or else to the application."""
    folder = filesystem.create_temporary_folder(
        spark, get_shared_folder(spark), purpose
    )
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(filesystem.remove_folder, spark, folder)
    return folder


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize a DataFrame as one table per partition value, so the planner has size statistics for each.

    Values must be simple strings that need no escaping in a partition path.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'tables')}/rows"
    df.write.partitionBy(column).parquet(path)
    data_df = df.drop(column)
    folders = {value: f"{path}/{column}={value}" for value in values}
    return {
        value: (
            spark.read.schema(data_df.schema).parquet(folder)
            if filesystem.exists(spark, folder)
            else data_df.limit(0)
        )
        for value, folder in folders.items()
    }


@contextmanager
def _use_cleanup_stack(removals: ExitStack) -> Iterator[None]:
    token = _cleanup_stack.set(removals)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch tables created inside a block or decorated function when it exits."""
    with ExitStack() as cleanup_stack, _use_cleanup_stack(cleanup_stack):
        yield


def materialized[**Arguments](
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize the DataFrame it returns and delete its intermediate scratch tables."""

    @functools.wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with ExitStack() as cleanup_stack:
            with _use_cleanup_stack(cleanup_stack):
                result_df = build(*args, **kwargs)
            return materialize(result_df)

    return wrapper


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without it being installed.

    Does nothing if the package was already shipped or is running from an archive passed to ``--py-files``.
    """
    sc = spark.sparkContext
    with _ship_package_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{filesystem.create_temporary_folder(spark, get_shared_folder(spark), 'code')}/{_ARCHIVE_NAME}"
        filesystem.create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
