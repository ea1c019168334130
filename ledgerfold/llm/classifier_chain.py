"""A chain of sparse logistic regressions, each using earlier models' predictions as features.

See Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification" (2011).
Later models are trained on out-of-fold predictions from earlier ones, so their weights reflect how
reliable those predictions are on unseen documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 300


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        n_rows, n_cols = self.shape
        return SparseMatrix(
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_cols)),
            np.append(self.values, values),
            (n_rows, n_cols + 1),
        )


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    def predict(self, features: SparseMatrix) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.intercept)

    @classmethod
    def fit(
        cls, features: SparseMatrix, labels: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Minimise log loss plus ``penalty`` times the L1 norm of the weights, using FISTA.

        Features must be non-negative. Rows with a NaN label are ignored. If there are no positive
        labels, the model always predicts 0.
        """
        has_label = ~np.isnan(labels)
        targets = np.nan_to_num(labels)
        if not targets.any():
            return cls(np.zeros(features.shape[1]), -np.inf)
        design = features.with_column(np.ones(len(labels)))
        design_t = design.transposed()
        n_cols = design.shape[1]
        # Derive a safe step size for each weight from an upper bound on its curvature.
        step_sizes = 4 / (design_t.times(has_label * design.times(np.ones(n_cols))) + 1)
        shrinkage = np.append(penalty * step_sizes[:-1], 0)
        prior_log_odds = np.log(targets.sum() / (has_label.sum() - targets.sum() + 1))
        weights = lookahead = np.append(np.zeros(n_cols - 1), prior_log_odds)
        for step in range(_TRAINING_STEPS):
            residuals = has_label * (_sigmoid(design.times(lookahead)) - targets)
            updated = lookahead - step_sizes * design_t.times(residuals)
            updated -= np.clip(updated, -shrinkage, shrinkage)
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )
        return cls(weights[:-1], float(weights[-1]))


@dataclass(frozen=True)
class ClassifierChain:
    models: tuple[LogisticModel, ...]

    def predict(self, features: SparseMatrix) -> list[np.ndarray]:
        """Return the predicted probabilities for each category, in chain order."""
        probabilities = []
        for model in self.models:
            probabilities.append(model.predict(features))
            features = features.with_column(probabilities[-1])
        return probabilities

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        labels: list[np.ndarray],
        folds: np.ndarray,
        penalty: float,
    ) -> ClassifierChain:
        """Fit one model per category array in ``labels``. ``folds`` assigns each row to a fold."""
        models = []
        for targets in labels:
            models.append(LogisticModel.fit(features, targets, penalty))
            if len(models) < len(labels):
                features = features.with_column(
                    predict_out_of_fold(features, targets, folds, penalty)
                )
        return cls(tuple(models))


def predict_out_of_fold(
    features: SparseMatrix, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's probability using a model trained on the other folds."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = LogisticModel.fit(features, np.where(held_out, np.nan, labels), penalty)
        probabilities[held_out] = model.predict(features)[held_out]
    return probabilities


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
