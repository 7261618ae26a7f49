"""Distributed proportional hazards regression (Cox, 1972), fitted with Newton's method.

Vehicles are sorted once by descending follow-up time, so the risk set for a repair event consists
of all preceding vehicles. Each distinct event time gets its own row, placed after the vehicles
with that time. Tied events therefore share one risk set (Breslow's method) and can still span
multiple tasks. Only per-partition totals are exchanged between partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from wearcast.functions.vectors import as_matrix
from wearcast.layout import VEHICLE
from wearcast.session import materialize
from wearcast.validation import InputError

log = logging.getLogger(__name__)

MAX_INPUTS = 2_000
MAX_STEPS = 100

# The fit has converged once a step's predicted log-likelihood gain falls below this value.
TOLERANCE = 1e-10


class _RiskSetBatch(NamedTuple):
    """Consecutive rows with their features, relative hazards, event counts and risk set sums."""

    batch: pa.RecordBatch
    inputs: np.ndarray
    hazards: np.ndarray
    repairs: np.ndarray
    at_risk: np.ndarray

    @property
    def baseline(self) -> np.ndarray:
        """The baseline hazard for event-time rows, and 0 for vehicle rows."""
        return self.repairs / np.where(self.repairs > 0, self.at_risk[:, 0], 1)


class _PartialLikelihood:
    """The penalized log partial likelihood and its derivatives at the given coefficients."""

    def __init__(self, sorted_df: DataFrame, coefficients: np.ndarray, penalty: float):
        self._blocks = sorted_df
        self.coefficients = coefficients
        self._penalty = penalty
        self._before = np.zeros(
            (sorted_df.rdd.getNumPartitions(), 1 + len(coefficients))
        )
        totals = self._by_block(
            lambda risk: np.r_[risk.hazards.sum(), risk.hazards @ risk.inputs]
        )
        self._before[1:] = totals.cumsum(axis=0)[:-1]

        def compute_likelihood_terms(risk: _RiskSetBatch) -> np.ndarray:
            event_term = risk.batch["repaired"].to_numpy() @ risk.inputs @ coefficients
            risk_set_term = risk.repairs @ np.log(
                np.where(risk.repairs > 0, risk.at_risk[:, 0], 1)
            )
            return np.array([event_term - risk_set_term, risk.baseline.sum()])

        log_likelihoods, baselines = self._by_block(compute_likelihood_terms).T
        self._cumulative = baselines[::-1].cumsum()[::-1]
        self.value = log_likelihoods.sum() - penalty * coefficients @ coefficients / 2

    def newton_step(self) -> tuple[np.ndarray, float]:
        """Return the Newton step and the gain predicted by the quadratic approximation."""
        cumulative = self._cumulative
        n_features = len(self.coefficients)

        def compute_derivatives(
            risk_batches: Iterator[_RiskSetBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0.0
            sums = np.zeros((1 + n_features, n_features))
            for risk in risk_batches:
                batch, events = risk.batch, risk.repairs > 0
                cum_hazard = (
                    cumulative[batch["block"][0].as_py()]
                    - offset
                    - risk.baseline.cumsum()
                )
                offset += risk.baseline.sum()
                expected_events = risk.hazards * cum_hazard
                means = risk.at_risk[events, 1:] / risk.at_risk[events, :1]
                sums[0] += (
                    batch["repaired"].to_numpy() @ risk.inputs
                    - risk.repairs[events] @ means
                )
                sums[1:] += (risk.inputs.T * expected_events) @ risk.inputs
                sums[1:] -= (means.T * risk.repairs[events]) @ means
            yield pa.record_batch(
                {"place": np.arange(sums.size), "value": sums.ravel()}
            )

        partial_sums = self._map(compute_derivatives, "place bigint, value double")
        sums = (
            partial_sums.groupBy("place")
            .sum("value")
            .toArrow()
            .sort_by("place")[1]
            .to_numpy()
        )
        gradient = sums[:n_features] - self._penalty * self.coefficients
        neg_hessian = sums[n_features:].reshape(
            n_features, n_features
        ) + self._penalty * np.eye(n_features)
        step = np.linalg.solve(neg_hessian, gradient)
        return step, step @ gradient / 2

    def baseline_hazard(self) -> DataFrame:
        """Return each event ``time`` with its repair count and ``hazard`` at all-zero features."""

        def compute_hazards(
            risk_batches: Iterator[_RiskSetBatch],
        ) -> Iterator[pa.RecordBatch]:
            for risk in risk_batches:
                times = risk.batch.select(["time", "n_repairs"])
                yield times.append_column("hazard", risk.baseline).filter(
                    risk.repairs > 0
                )

        return self._map(
            compute_hazards, "time double, n_repairs bigint, hazard double"
        )

    def _map(
        self, func: Callable[[Iterator[_RiskSetBatch]], Iterator], schema: str
    ) -> DataFrame:
        coefficients = self.coefficients
        partition_offsets = self._before

        def iter_risk_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[_RiskSetBatch]:
            carry = 0.0
            for batch in filter(len, batches):
                inputs = as_matrix(batch["vector"])
                repairs = batch["n_repairs"].to_numpy()
                with np.errstate(all="ignore"):
                    hazards = np.exp(inputs @ coefficients) * (repairs == 0)
                    prefix_sums = carry + np.c_[
                        hazards, inputs * hazards[:, None]
                    ].cumsum(axis=0)
                    carry, offset = (
                        prefix_sums[-1],
                        partition_offsets[batch["block"][0].as_py()],
                    )
                    yield _RiskSetBatch(
                        batch, inputs, hazards, repairs, offset + prefix_sums
                    )

        return self._blocks.mapInArrow(
            lambda batches: func(iter_risk_batches(batches)), schema
        )

    def _by_block(self, func: Callable[[_RiskSetBatch], np.ndarray]) -> np.ndarray:
        def sum_partition(
            risk_batches: Iterator[_RiskSetBatch],
        ) -> Iterator[pa.RecordBatch]:
            if parts := [
                (risk.batch["block"][:1], func(risk)) for risk in risk_batches
            ]:
                yield pa.record_batch(
                    {"block": parts[0][0], "sums": [sum(x for _, x in parts)]}
                )

        partition_ids, sums = (
            self._map(sum_partition, "block int, sums array<double>").toArrow().columns
        )
        totals = np.zeros((len(self._before), len(sums[0])))
        totals[partition_ids.to_numpy()] = as_matrix(sums)
        return totals


def fit_cox(
    df: DataFrame, n_features: int, penalty: float = 1.0
) -> tuple[np.ndarray, DataFrame]:
    """Fit an L2-regularized Cox model and return its coefficients and baseline hazard.

    Each vehicle has a ``vector`` of ``n_features`` values and was observed until ``time``, when it
    was either ``repaired`` (1) or right-censored (0). The coefficients maximize the log partial
    likelihood minus ``penalty`` times half their squared norm. If there are no repairs, the
    coefficients are 0 and the baseline hazard is empty.
    """
    if n_features > MAX_INPUTS:
        raise InputError(
            f"A survival model takes at most {MAX_INPUTS:,} inputs, not {n_features:,}"
        )
    event_times = (
        df.filter("repaired = 1").groupBy("time").agg(count("*").alias("n_repairs"))
    )
    if event_times.isEmpty():
        return np.zeros(n_features), event_times.withColumn("hazard", lit(0.0))
    sort_keys = [desc("time"), "n_repairs", VEHICLE]
    sorted_df = materialize(
        df.selectExpr("time", "0L AS n_repairs", VEHICLE, "repaired", "vector")
        .union(
            event_times.selectExpr("*", "NULL", "0", f"array_repeat(0D, {n_features})")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("block", spark_partition_id())
    )

    best = _PartialLikelihood(sorted_df, np.zeros(n_features), penalty)
    step, gain = best.newton_step()
    for _ in range(MAX_STEPS):
        candidate = _PartialLikelihood(sorted_df, best.coefficients + step, penalty)
        if not best.value - 1e-12 * abs(best.value) <= candidate.value < np.inf:
            step = step / 2
            continue
        best = candidate
        if gain < TOLERANCE:
            break
        step, gain = best.newton_step()
    else:
        log.warning("The survival model has not converged in %d steps", MAX_STEPS)
    return best.coefficients, best.baseline_hazard()
