"""Model ROAS as the product of channel, campaign type and region effects.

Matching each label's total revenue is equivalent to Poisson regression with spend as the exposure,
solved here with Newton's method. Each step runs one aggregation over the cells, collects only the
sums per label pair to the driver, and solves the resulting sparse system by conjugate gradients.
The cost therefore scales with the number of observed pairs, not the square of the label count.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from adtally.functions.literals import constant_array
from adtally.functions.numeric import ratio, sum_money
from adtally.operators.ordering import running_totals
from adtally.sources.scratch import materialize

DIMENSIONS = ("channel", "campaign_type", "region")

_EFFECT_INDEX_COLUMNS = [f"{name}_slot" for name in DIMENSIONS]

# The fit has converged when no effect changes by more than this fraction.
_TOLERANCE = 1e-10
_MAX_NEWTON_STEPS = 100

# Relative errors in a label's revenue below this are within double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-13

# The sums for this many label pairs use about 250 MB of driver memory.
MAX_LABEL_PAIRS = 10_000_000

# Maximum change in any log effect per Newton step; larger steps can overshoot.
_MAX_STEP = 2.0


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge within the iteration limit."""


def _with_effect_indices(cells: DataFrame) -> tuple[DataFrame, int]:
    """Return the cells with an effect vector index per dimension, and the vector's length."""
    labels = cells.unpivot([], list(DIMENSIONS), "dimension", "label").distinct()
    labels = materialize(
        running_totals(labels, ["dimension", "label"], {"number": F.lit(1)})
    )
    for name, index_col in zip(DIMENSIONS, _EFFECT_INDEX_COLUMNS, strict=True):
        dimension_labels = labels.filter(F.col("dimension") == name)
        cells = cells.join(
            dimension_labels.selectExpr(
                f"label AS {name}", f"int(number - 1) AS {index_col}"
            ),
            name,
        )
    return materialize(cells), labels.count()


def _group_by_label_pair(cells: DataFrame) -> GroupedData:
    pairs = (
        f"struct({a} AS left, {b} AS right)"
        for a, b in combinations(_EFFECT_INDEX_COLUMNS, 2)
    )
    return cells.selectExpr("*", f"inline(array({', '.join(pairs)}))").groupBy(
        "left", "right"
    )


def _solve_weighted_least_squares(
    cells: DataFrame, num_effects: int, weight: Column, residual: Column
) -> np.ndarray:
    """Fit additive effects to ``residual / weight`` by weighted least squares.

    Solves the normal equations with Jacobi-preconditioned conjugate gradients.
    """
    pair_sums = _group_by_label_pair(cells).agg(
        F.sum(weight).alias("w"), F.sum(residual).alias("r")
    )
    left, right, weights, residuals = (
        column.to_numpy() for column in pair_sums.toArrow().columns
    )

    def sum_by_label(left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
        return np.bincount(left, left_values, num_effects) + np.bincount(
            right, right_values, num_effects
        )

    # Each cell appears in two pairs per label, so halve the sums to avoid double counting.
    diagonal = sum_by_label(weights, weights) / 2
    cg_residual = sum_by_label(residuals, residuals) / 2
    effects = np.zeros(num_effects)
    direction = np.zeros(num_effects)
    prev_rho = np.inf
    tolerance = max(
        _ROUNDING_TOLERANCE, _TOLERANCE * np.abs(cg_residual / diagonal).max(initial=0)
    )
    for _ in range(50 * num_effects):
        preconditioned = cg_residual / diagonal
        if np.abs(preconditioned).max() <= tolerance:
            break
        rho = cg_residual @ preconditioned
        direction = preconditioned + direction * (rho / prev_rho)
        prev_rho = rho
        matvec = sum_by_label(weights * direction[right], weights * direction[left])
        matvec += diagonal * direction
        step_size = rho / (direction @ matvec)
        effects = effects + step_size * direction
        cg_residual = cg_residual - step_size * matvec
    return effects


def _fit_effects(cells: DataFrame) -> DataFrame:
    cells, num_effects = _with_effect_indices(cells)
    if _group_by_label_pair(cells).count().count() > MAX_LABEL_PAIRS:
        raise ValueError(f"the labels form more than {MAX_LABEL_PAIRS} pairs")
    revenue = F.col("revenue").cast("double")

    def predict_roas(effects: np.ndarray) -> Column:
        effects_array = constant_array(effects, "double")
        return F.exp(
            sum(F.get(effects_array, index_col) for index_col in _EFFECT_INDEX_COLUMNS)
        )

    effects = _solve_weighted_least_squares(
        cells, num_effects, revenue, revenue * F.log(ratio("revenue", "spend"))
    )
    for _ in range(_MAX_NEWTON_STEPS):
        fitted = F.col("spend") * predict_roas(effects)
        step = _solve_weighted_least_squares(
            cells, num_effects, fitted, revenue - fitted
        )
        step_norm = np.abs(step).max(initial=0)
        effects += step / max(1.0, step_norm / _MAX_STEP)
        # Newton's method converges quadratically, so the remaining error is about step_norm**2.
        if step_norm**2 < _TOLERANCE:
            return cells.withColumn("expected_roas", predict_roas(effects))
    raise ConvergenceError(f"no fit after {_MAX_NEWTON_STEPS} Newton steps")


def roas_factor_fit(master: DataFrame) -> DataFrame:
    """Return ``expected_roas`` and ``lift`` per channel, type and region with positive revenue."""
    cells = materialize(
        master.dropna(subset=DIMENSIONS)
        .groupBy(*DIMENSIONS)
        .agg(
            sum_money("total_spend").alias("spend"),
            sum_money("total_revenue").alias("revenue"),
        )
        .filter("revenue > 0")
    )
    lift = ratio("revenue", F.col("spend") * F.col("expected_roas"))
    return _fit_effects(cells).select(
        *cells.columns, "expected_roas", lift.alias("lift")
    )
