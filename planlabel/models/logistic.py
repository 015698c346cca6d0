"""Multinomial logistic regression, fitted by MLlib."""

import math
from dataclasses import dataclass, replace

from pyspark.ml import classification

from planlabel.models.classifier import (
    MLLIB_OUTPUT_COLS,
    CandidateEstimator,
    Classifier,
    MllibClassifier,
)
from planlabel.models.matrix import Examples
from planlabel.models.solvers import SOLVERS_AT_ONCE, solve

# In each iteration, every task fetches all coefficients and returns a gradient of the same size. The coefficient count
# grows with the data, so increase the partition size before adding more tasks.
_TARGET_TASKS = 24
_MAX_ROWS_PER_TASK = 500_000


class LogisticRegression(MllibClassifier):
    """A fitted logistic regression."""

    model_class = classification.LogisticRegressionModel


@dataclass(frozen=True)
class Logistic(CandidateEstimator):
    """Minimizes ``c * summed cross-entropy + squared weights / 2`` on unscaled features."""

    name = "Logistic Regression"
    c: float = 0.5
    max_iterations: int = 1000
    tolerance: float = 1e-4

    def fit_trials(self, examples: Examples, seed: int) -> dict[int, Classifier]:
        target_rows_per_task = math.ceil(
            max(map(examples.count, examples.sizes)) / _TARGET_TASKS
        )
        rows_per_task = max(
            examples.rows_per_task, min(target_rows_per_task, _MAX_ROWS_PER_TASK)
        )
        return replace(examples, rows_per_task=rows_per_task).for_each_trial(
            self._fit, SOLVERS_AT_ONCE
        )

    def _fit(self, examples: Examples, trial: int) -> LogisticRegression:
        # MLlib uses the mean loss, whereas ``c`` scales the summed loss.
        estimator = classification.LogisticRegression(
            family="multinomial",
            regParam=1 / (self.c * examples.count(trial)),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            **MLLIB_OUTPUT_COLS,
        )
        return LogisticRegression(
            solve(estimator, examples.for_mllib(trial), self.name)
        )
