"""Attribution using user-level logistic regression."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions import kernels
from clickledger.functions.credit import is_converting_event
from clickledger.functions.keys import numeric_id
from clickledger.functions.numbers import zero_if_null
from clickledger.sources.workspace import checkpoint

# Limit the coefficients sent to every task (one per campaign) and the Hessian entries collected to the driver.
MAX_CAMPAIGNS = 1_000_000
HESSIAN_CELLS = 1 << 20
MAX_ITERATIONS = 200

# Newton's method converges almost quadratically, so the error left after a step this small is negligible.
_STEP_TOLERANCE = 1e-5
_RESIDUAL_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-10


def attribution_regression(
    touchpoints: DataFrame, penalty: float = 1.0, hessian_cells: int = HESSIAN_CELLS
) -> DataFrame:
    """Estimate how clicking each campaign changes a user's odds of converting.

    The model has one binary feature per campaign and an unpenalised intercept. It minimises the total log loss
    plus ``penalty`` times half the squared L2 norm of the coefficients. ``expected_without`` is the expected
    number of a campaign's users who would convert had they not clicked it. The fitted columns are null if all
    users or no users convert.

    Fitting uses Newton's method, solving each step by distributed conjugate gradient. The preconditioner is
    the Hessian's block diagonal, with ``hessian_cells`` entries in total: a larger value saves passes over the
    data without changing the result. Raises RuntimeError if the fit does not converge.
    """
    # Aggregate users with the same set of clicked campaigns into one weighted example; most users share a set.
    examples = checkpoint(
        touchpoints.filter(F.col("campaign_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_set(numeric_id("campaign_id"))).alias("features"),
            F.bool_or(is_converting_event()).alias("converted"),
        )
        .groupBy("features")
        .agg(F.count("*").alias("rows"), F.count_if("converted").alias("positives"))
    )
    distinct_campaigns = (
        examples.select(F.explode("features")).distinct().limit(MAX_CAMPAIGNS + 1)
    )
    campaigns = np.sort(distinct_campaigns.toArrow()[0].to_numpy())
    if len(campaigns) > MAX_CAMPAIGNS:
        raise ValueError(f"a regression can have at most {MAX_CAMPAIGNS} campaigns")
    n_users, n_converters = examples.agg(
        zero_if_null(F.sum("rows")), zero_if_null(F.sum("positives"))
    ).first()

    can_fit = 0 < n_converters < n_users
    model = np.zeros(len(campaigns) + 1)
    if can_fit:
        model[-1] = np.log(n_converters / (n_users - n_converters))
        model = _fit_by_newton(examples, campaigns, penalty, model, hessian_cells)

    def null_if_unfitted(value: Column) -> Column:
        return F.when(F.lit(can_fit), value)

    compute_expectations = partial(
        kernels.logistic_expectations, features=campaigns, model=model
    )
    return (
        examples.mapInArrow(compute_expectations, kernels.EXPECTATIONS_SCHEMA)
        .groupBy(F.col("feature").cast("string").alias("campaign_id"))
        .agg(
            F.sum("rows").cast("long").alias("user_count"),
            F.sum("positives").cast("long").alias("converting_users"),
            null_if_unfitted(F.exp(F.max("coefficient"))).alias("odds_ratio"),
            null_if_unfitted(F.sum("expected")).alias("expected_conversions"),
            null_if_unfitted(F.sum("expected_without")).alias("expected_without"),
        )
    )


def _fit_by_newton(
    examples: DataFrame,
    campaigns: np.ndarray,
    penalty: float,
    model: np.ndarray,
    hessian_cells: int,
) -> np.ndarray:
    """Return the coefficients of ``campaigns`` followed by the intercept, halving any step that increases the loss."""
    size = len(model)
    width = min(size, max(1, hessian_cells // size))
    penalties = np.append(np.full(size - 1, penalty), 0)

    def aggregate(kernel: Callable, length: int, **kwargs) -> np.ndarray:
        partial_sums = examples.mapInArrow(
            partial(kernel, features=campaigns, **kwargs), "cell long, value double"
        )
        totals = partial_sums.groupBy("cell").sum("value").toArrow()
        return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), length)

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        return (
            aggregate(
                kernels.logistic_curvature, size, model=model, direction=direction
            )
            + penalties * direction
        )

    best_loss, step = np.inf, np.zeros(size)
    for _ in range(MAX_ITERATIONS):
        candidate = model + step
        packed = aggregate(
            kernels.logistic_derivatives,
            1 + size + size * width,
            model=candidate,
            width=width,
        )
        loss = packed[0] + penalties @ candidate**2 / 2
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        model, best_loss = candidate, loss
        gradient = packed[1 : 1 + size] + penalties * candidate
        block_rows = packed[1 + size :].reshape(size, width)
        step = _solve_conjugate_gradient(
            hessian_vector_product,
            _build_block_solver(block_rows, penalties),
            -gradient,
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return model + step
    raise RuntimeError(f"the regression did not converge in {MAX_ITERATIONS} steps")


def _build_block_solver(
    block_rows: np.ndarray, penalties: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a solver for the penalised Hessian's diagonal blocks from the rows of their upper triangles."""
    split_indices = range(block_rows.shape[1], len(block_rows), block_rows.shape[1])
    # Avoid ``np.linalg.inv``: OpenBLAS's threaded LU can deadlock after a process forks, as PySpark does.
    decompositions = [
        np.linalg.eigh(rows[:, : len(rows)] + np.diag(block_penalties), UPLO="U")
        for rows, block_penalties in zip(
            np.split(block_rows, split_indices), np.split(penalties, split_indices)
        )
    ]

    def solve(vector: np.ndarray) -> np.ndarray:
        block_systems = zip(decompositions, np.split(vector, split_indices))
        return np.concatenate(
            [
                eigvecs @ (rhs @ eigvecs / eigvals)
                for (eigvals, eigvecs), rhs in block_systems
            ]
        )

    return solve


def _solve_conjugate_gradient(
    matvec: Callable, precondition: Callable, target: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target`` using the preconditioned conjugate gradient method."""
    solution, residual = np.zeros_like(target), target
    direction = precondition(residual)
    error = initial_error = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if error <= _RESIDUAL_TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        error, previous_error = residual @ preconditioned, error
        direction = preconditioned + error / previous_error * direction
    raise RuntimeError(
        f"a step of the regression did not converge in {MAX_ITERATIONS} passes"
    )
