"""PageRank of airports, weighted by flight count.

With ``A`` the damped transition matrix, the solution of ``mass = 1 + A mass`` is proportional to
PageRank, and dangling nodes need no special handling. Each job propagates the residual of that
equation along the edges for several steps and then takes the best combination of the iterates
(reduced rank extrapolation; Sidi, 2008), which needs a third of the steps of fixed-point iteration.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from skytally.network.graph import send_messages, add_self_loops
from skytally.runtime.scratch import keeps_only_result, materialize

_STEPS_PER_JOB = 10
_RESIDUALS = [f"residual_{step}" for step in range(_STEPS_PER_JOB + 1)]


@keeps_only_result
def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank scores that sum to 1, each with relative error at most ``tolerance``."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    links = materialize(add_self_loops(links))
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_weight = coalesce(col("weight") / col("outflow") * damping, lit(0.0)).alias(
        "share"
    )
    transitions = materialize(
        links.join(out_weights, "source").select("source", "target", damped_weight)
    )

    nodes = transitions.filter("source = target")
    state = nodes.selectExpr("source AS node", "0D AS mass", "1D AS residual_0")
    # The maximum residual bounds the relative error of every mass; normalisation may double it.
    max_residual = 1.0
    while max_residual > tolerance / 2:
        state, max_residual = _extrapolate_state(
            materialize(_propagate_residuals(state, transitions))
        )

    total_mass = state.agg(F.sum("mass")).first()[0] or 1.0
    return state.select(
        col("node").alias("airport_iata"), (col("mass") / total_mass).alias("score")
    )


def _propagate_residuals(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add one residual column for each step of fixed-point iteration."""
    passthrough_aggs = [expr("max(if(source = node, mass, NULL)) AS mass")]
    for residual, next_residual in zip(_RESIDUALS, _RESIDUALS[1:]):
        passthrough_aggs.append(
            expr(f"max(if(source = node, {residual}, NULL)) AS {residual}")
        )
        incoming_sum = expr(f"sum(share * {residual}) AS {next_residual}")
        state = (
            send_messages(state, transitions)
            .groupBy("node")
            .agg(*passthrough_aggs, incoming_sum)
        )
    return state


def _extrapolate_state(residuals: DataFrame) -> tuple[DataFrame, float]:
    """Return the next state and its maximum absolute residual.

    The last iterate always reduces the residual's L1 norm, so it is the fallback whenever
    extrapolation does no better. This guarantees convergence on any graph.
    """
    candidates = [np.eye(len(_RESIDUALS))[-1], _solve_least_squares_weights(residuals)]
    abs_residuals = [
        f"abs({_build_weighted_sum_sql(weights)})" for weights in candidates
    ]
    norms = residuals.selectExpr(
        *[f"array(nvl(sum({r}), 0), nvl(max({r}), 0))" for r in abs_residuals]
    ).first()
    (_, max_residual), weights = min(
        zip(norms, candidates), key=lambda candidate: candidate[0]
    )
    # Iterate j is the mass plus all residuals before j.
    mass_weights = 1 - np.cumsum(weights)
    state = residuals.selectExpr(
        "node",
        f"mass + {_build_weighted_sum_sql(mass_weights)} AS mass",
        f"{_build_weighted_sum_sql(weights)} AS residual_0",
    )
    return state, max_residual


def _solve_least_squares_weights(residuals: DataFrame) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the L2 norm of the combined residual."""
    n_residuals = len(_RESIDUALS)
    pairs = combinations_with_replacement(_RESIDUALS, 2)
    dot_products = ", ".join(f"nvl(sum({a} * {b}), 0)" for a, b in pairs)
    gram = np.zeros((n_residuals, n_residuals))
    gram[np.triu_indices(n_residuals)] = residuals.selectExpr(
        f"array({dot_products})"
    ).first()[0]
    gram += np.triu(gram, 1).T
    gram /= gram.trace() or 1.0
    weights = np.linalg.solve(gram + 1e-14 * np.eye(n_residuals), np.ones(n_residuals))
    return weights / weights.sum()


def _build_weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e} * {name}" for weight, name in zip(weights, _RESIDUALS)
    )
