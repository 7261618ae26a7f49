"""Decision thresholds and misclassification costs.

A scored DataFrame has the label in ``y_true`` and the failure probability in ``y_proba``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Decision thresholds: the neutral baseline, the production value and the tuning grid.
NEUTRAL_THRESHOLD = 0.5
PRODUCTION_THRESHOLD = 0.51
CANDIDATE_THRESHOLDS = tuple(step * 0.01 + 0.01 for step in range(99))

# False positive (false alarm), false negative (missed failure), and true positive or negative.
ERROR_TYPES = ("FP", "FN", "Correct")


@dataclass(frozen=True)
class Costs:
    """Costs of a false negative (missed failure) and a false positive (unnecessary inspection)."""

    fn_cost: int = 50
    fp_cost: int = 1

    def __post_init__(self) -> None:
        if min(self.fn_cost, self.fp_cost) < 0:
            raise ValueError(f"Costs can't be negative: {self}")

    def overridden(self, fn_cost: int | None, fp_cost: int | None) -> Costs:
        """Return a copy with the given costs overridden; ``None`` keeps the current value."""
        return Costs(
            self.fn_cost if fn_cost is None else fn_cost,
            self.fp_cost if fp_cost is None else fp_cost,
        )

    def total(self) -> Column:
        """Compute the total misclassification cost from the ``fn`` and ``fp`` count columns."""
        return self.fn_cost * col("fn") + self.fp_cost * col("fp")


DEFAULT_COSTS = Costs()


def is_predicted_positive(threshold: float = PRODUCTION_THRESHOLD) -> Column:
    """Return whether the predicted probability is at or above the threshold."""
    return col("y_proba") >= threshold


def error_type(threshold: float = PRODUCTION_THRESHOLD) -> Column:
    """Classify each prediction as ``FP``, ``FN`` or ``Correct``."""
    label = col("y_true")
    return (
        when((label == 0) & is_predicted_positive(threshold), "FP")
        .when((label == 1) & ~is_predicted_positive(threshold), "FN")
        .otherwise("Correct")
    )


def is_labelled() -> Column:
    """Return whether the label is 0 or 1."""
    return col("y_true").isin(0, 1)


def is_evaluable() -> Column:
    """Return whether the row has a binary label and a probability in [0, 1]."""
    return is_labelled() & col("y_proba").between(0.0, 1.0)


def is_misclassified() -> Column:
    """Return whether ``error_type`` is a false positive or a false negative."""
    return col("error_type").isin("FP", "FN")
