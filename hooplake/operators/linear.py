"""Distributed solver for sparse linear systems, with one DataFrame row per unknown."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.nulls import total
from hooplake.sources.scratch import IterationStateStore


@dataclass(frozen=True)
class SolverProgress:
    """Convergence metrics for the current iterate ``x`` of ``A x = b``.

    ``gain`` is the decrease in the objective ``x'Ax - 2b'x`` from its initial value of zero.
    """

    largest_residual: float
    squared_residual: float
    gain: float


def conjugate_gradient(
    system: DataFrame,
    key: Sequence[str],
    matvec: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[SolverProgress], bool],
) -> DataFrame:
    """Solve ``A x = b`` for a symmetric positive definite ``A``; return the key and ``solution``.

    ``A = D + S``, where ``D`` is diagonal and ``S`` is sparse. ``system`` has one row per unknown, holding
    its key and its entries in ``b`` (``target``), ``D`` (``shift``) and the diagonal of ``A`` (``diagonal``).
    ``matvec`` takes a vector as rows of key and ``value``, and returns rows of key and ``product`` that
    sum, per key, to ``S`` times that vector.

    This is the Jacobi-preconditioned variant of Chronopoulos and Gear (1989), which computes all inner
    products at the same point in an iteration. Each iteration is therefore a single Spark query. The
    vectors stay distributed, and only five scalars are returned to the driver.
    """
    state = system.select(
        *key,
        *[F.col(name).cast("double") for name in ("target", "shift", "diagonal")],
        F.col("target").cast("double").alias("residual"),
        *[
            F.lit(0.0).alias(name)
            for name in ("solution", "direction", "direction_product")
        ],
    )
    residual = F.col("residual")
    preconditioned = F.col("residual") / F.col("diagonal")
    vector_sums = [
        F.sum(name).alias(name)
        for name in [*state.columns, "product"]
        if name not in key
    ]
    metric_exprs = {
        "energy": total(residual * preconditioned),
        "curvature": total(F.col("product") * preconditioned),
        "largest_residual": F.zeroifnull(F.max(F.abs(residual))),
        "squared_residual": total(residual * residual),
        "gain": total(F.col("solution") * (F.col("target") + residual)),
    }
    store = IterationStateStore()
    step_size = None
    prev_rho = None
    while True:
        terms = state.withColumn(
            "product", F.col("shift") * preconditioned
        ).unionByName(
            matvec(state.select(*key, preconditioned.alias("value"))),
            allowMissingColumns=True,
        )
        state, metrics = store.advance(
            terms.groupBy(*key).agg(*vector_sums), **metric_exprs
        )
        rho = metrics.pop("energy")
        curvature = metrics.pop("curvature")
        if rho == 0 or has_converged(SolverProgress(**metrics)):
            return state.select(*key, "solution")

        beta = rho / prev_rho if step_size else 0.0
        if step_size:
            curvature -= beta * rho / step_size
        if not 0 < curvature < float("inf"):
            raise ArithmeticError(
                "the system is not positive definite within double precision"
            )
        step_size, prev_rho = rho / curvature, rho
        direction = preconditioned + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("direction_product")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "solution": F.col("solution") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
