"""Run tracking and model registry, backed by append-only Parquet tables.

Each append is committed as one atomic version and skips existing records, so writes are idempotent.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.operators.candidates import winners, with_fold_summary
from planlabel.operators.numbering import with_position
from planlabel.operators.totals import with_group_totals
from planlabel.runtime import map_concurrently
from planlabel.schema import TRAINING_CLASSES
from planlabel.settings import DEFAULTS, TrainingSettings
from planlabel.sources.scratch import materialize, temporary_tables
from planlabel.sources.tables import create_local_dataframe
from planlabel.sources.versions import DATA, VersionedFolder

DEFAULT_MODEL_NAME = "restriction_classifier"

_RUNS_SCHEMA = (
    "run_key string, parent_key string, run_id bigint, fit_id bigint, scope string, run_name string, "
    "started_at timestamp_ntz"
)
_ENTRIES_SCHEMA = (
    "run_key string, kind string, name string, number_value double, text_value string"
)
_ENTRY_TABLES = {
    "param": "params",
    "metric": "metrics",
    "tag": "tags",
    "artifact": "artifacts",
}
_VERSIONS_SCHEMA = (
    "model_version bigint, run_id bigint, fit_id bigint, model_name string, test_accuracy double, "
    "trained_at timestamp_ntz, model_path string"
)

# Logged metric names mapped to their source columns in the fit results.
_CHILD_METRICS = {
    "cv_accuracy_mean": "cv_mean",
    "cv_accuracy_std": "cv_std",
    "train_accuracy": "train_accuracy",
    "test_accuracy": "test_accuracy",
    "training_time_s": "fit_seconds",
}
_PARENT_METRICS = {
    "best_test_accuracy": "test_accuracy",
    "best_train_accuracy": "train_accuracy",
    "best_cv_accuracy_mean": "cv_mean",
    "train_test_gap": "train_test_gap",
    "train_cv_gap": "train_cv_gap",
}


def parent_key() -> Column:
    """Derive the parent run's ``run_key`` from the ``run_id`` column."""
    return F.expr("concat('run-', run_id)")


def _build_entries(**exprs_by_kind: Mapping[str, object]) -> Column:
    """Build an array of entry structs from SQL expressions keyed by kind and name."""
    entries = []
    for kind, exprs in exprs_by_kind.items():
        for name, expr in exprs.items():
            number_expr, text_expr = ("NULL", expr) if kind == "tag" else (expr, "NULL")
            entries.append(
                f"struct('{kind}' AS kind, '{name}' AS name,"
                f" double({number_expr}) AS number_value, string({text_expr}) AS text_value)"
            )
    return F.expr(f"array({', '.join(entries)})")


def _build_runs(
    fits: DataFrame, settings: TrainingSettings, class_count: int
) -> DataFrame:
    """Build a parent run and one child run per fit, with entries, for each training run that has a best model."""
    params = {
        "tfidf_max_features": settings.max_terms,
        "test_size": settings.test_share,
        "cv_folds": settings.folds,
        "random_state": settings.seed,
        "num_classes": class_count,
        "train_samples": "train_rows",
        "test_samples": "test_rows",
    }
    tags = {"best_model": "model_name", "fit_status": "fit_status"}
    parent_cols = {
        "run_key": parent_key(),
        "parent_key": F.lit(None).cast("string"),
        "scope": F.lit("parent"),
        "run_name": F.concat(F.lit("training run "), "started_at"),
        "entries": _build_entries(param=params, tag=tags, metric=_PARENT_METRICS),
    }
    child_cols = {
        "run_key": F.expr("concat('fit-', fit_id)"),
        "parent_key": parent_key(),
        "scope": F.lit("child"),
        "run_name": F.col("model_name"),
        "entries": _build_entries(
            tag={"model_type": "model_name"}, metric=_CHILD_METRICS
        ),
    }
    cols = [*parent_cols, "run_id", "fit_id", "started_at"]
    fits_with_counts = with_group_totals(
        fits, ["run_id"], "fit_id", tested_fits=F.isnotnull("test_accuracy")
    )
    child_fits = with_fold_summary(fits_with_counts.filter("tested_fits > 0"))
    return (
        winners(fits)
        .withColumns(parent_cols)
        .select(cols)
        .union(child_fits.withColumns(child_cols).select(cols))
    )


class RunTracker:
    """Tracking store backed by the ``runs``, ``params``, ``metrics``, ``tags`` and ``artifacts`` tables.

    Entries reference their run by ``run_key``, and child runs reference their parent by ``parent_key``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(spark, f"{path}/runs")

    @temporary_tables()
    def log(
        self,
        fits: DataFrame,
        settings: TrainingSettings = DEFAULTS,
        class_count: int = len(TRAINING_CLASSES),
        extra_entries: DataFrame | None = None,
    ) -> None:
        """Log the runs in ``fits`` that aren't stored yet, along with any ``extra_entries`` for those runs."""
        new_runs = materialize(
            _build_runs(fits, settings, class_count).join(
                self.runs(), "run_key", "left_anti"
            )
        )
        entries = new_runs.select("run_key", F.inline("entries"))
        if extra_entries is not None:
            entries = entries.unionByName(
                extra_entries.join(new_runs, "run_key", "left_semi")
            )
        entries = entries.filter("number_value IS NOT NULL OR text_value IS NOT NULL")
        tables = {
            table: entries.filter(f"kind = '{kind}'")
            for kind, table in _ENTRY_TABLES.items()
        }
        tables["runs"] = new_runs.drop("entries")
        with self._folder.publish() as path:
            map_concurrently(
                fits.sparkSession,
                lambda table: tables[table].write.parquet(f"{path}/{table}"),
                tables,
            )

    def runs(self) -> DataFrame:
        """Return all stored parent and child runs."""
        return self._folder.read_all("runs", _RUNS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return all stored entries joined with their run's ids and scope."""
        tables = (
            self._folder.read_all(table, _ENTRIES_SCHEMA)
            for table in _ENTRY_TABLES.values()
        )
        runs = self.runs().select("run_key", "run_id", "fit_id", "scope")
        return runs.join(reduce(DataFrame.union, tables), "run_key").drop("run_key")


class ModelRegistry:
    """Registry of the versions of one named model. Version numbers are immutable once assigned."""

    def __init__(
        self, spark: SparkSession, path: str, name: str = DEFAULT_MODEL_NAME
    ) -> None:
        self._folder = VersionedFolder(spark, f"{path}/registry/{name}")

    def latest_version(self) -> int:
        """Return the highest version number, or 0 if the registry is empty."""
        return self._rows().agg(F.max("model_version")).first()[0] or 0

    def versions(self) -> DataFrame:
        """Return all versions, flagging the highest with ``is_latest``."""
        return self._rows().withColumn(
            "is_latest", F.col("model_version") == self.latest_version()
        )

    def adopt(self, saved_models: DataFrame) -> None:
        """Import unregistered versions from a ``saved_models`` table, preserving their version numbers."""
        imported_versions = saved_models.selectExpr(
            "model_version",
            "metrics.model_name",
            "metrics.test_accuracy",
            "saved_at AS trained_at",
        )
        self._append(imported_versions.join(self._rows(), "model_version", "left_anti"))

    @temporary_tables()
    def register(self, fits: DataFrame, model_path: str | None = None) -> None:
        """Register the best model of each unregistered run as a new version, ordered by run start time."""
        best_fits = winners(fits).join(self._rows(), "run_id", "left_anti")
        metadata = best_fits.selectExpr(
            "run_id",
            "fit_id",
            "model_name",
            "test_accuracy",
            "started_at AS trained_at",
        )
        version_cols = {
            "model_version": F.col("position") + self.latest_version() + 1,
            "model_path": F.lit(model_path).cast("string"),
        }
        self._append(
            with_position(metadata, ["trained_at", "run_id"])
            .withColumns(version_cols)
            .drop("position")
        )

    def _rows(self) -> DataFrame:
        return self._folder.read_all(DATA, _VERSIONS_SCHEMA)

    def _append(self, versions: DataFrame) -> None:
        empty_df = create_local_dataframe(self._folder.spark, [], _VERSIONS_SCHEMA)
        self._folder.write(empty_df.unionByName(versions, allowMissingColumns=True))
