"""Iterative propagation over a directed graph until convergence: shortest-path distances and linear systems."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.operators.network import STEPS_PER_PASS, own, prepared_network
from entrylens.runtime import materialise_with_metrics


def hop_distances(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each `node`'s shortest `distance` in edges (`source`, `target`) from an `is_origin` node, or null if unreachable."""
    min_distance = F.min(F.col("distance") + F.col("weight"))
    step_aggregates = [
        min_distance.alias("distance"),
        (~min_distance.eqNullSafe(own("distance"))).alias("has_changed"),
    ]
    with prepared_network(
        nodes.withColumn("base", F.when(F.col("is_origin"), 0.0)),
        edges.withColumn("weight", F.lit(1.0)),
        base=F.expr("least(base, weight + source_base)"),
        weight=F.expr("weight + source_weight"),
    ) as network:
        state, changed_count = (
            network.first_state(F.col("base").alias("distance")),
            network.node_count,
        )
        while changed_count:
            state, (changed_count,) = materialise_with_metrics(
                network.run_pass(state, step_aggregates),
                "distances",
                F.count_if("has_changed"),
            )
        return network.named(state, F.col("distance").cast("int"))


def solve_linear(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve value(target) = base(target) + sum(weight * value(source)) for the `value` of each `node`.

    The fixed-point iteration must converge, as it does for PageRank and absorbing Markov chains. Each pass stores
    its per-step deltas and applies reduced rank extrapolation to remove the slowly converging modes caused by nearly
    closed cycles. Iteration stops when the estimated error norm is within `tolerance`.
    """
    delta_columns = [f"change_{lag}" for lag in range(STEPS_PER_PASS, -1, -1)]
    latest_delta = delta_columns[-1]
    # Shift the deltas by one column per step so that all steps have the same plan and reuse the generated code.
    shifted_deltas = [
        own(newer).alias(older)
        for older, newer in zip(delta_columns, delta_columns[1:])
    ]
    step_aggregates = [
        own("value").alias("value"),
        *shifted_deltas,
        F.sum(F.col("weight") * F.col(latest_delta)).alias(latest_delta),
    ]
    with prepared_network(
        nodes,
        edges,
        base=F.expr("base + weight * source_base"),
        weight=F.expr("weight * source_weight"),
    ) as network:
        state = network.first_state(
            F.lit(0.0).alias("value"),
            *(F.col("base").alias(name) for name in delta_columns),
        )
        error = np.inf if network.node_count else 0.0
        while error > tolerance:
            state, error = _extrapolate(
                network.run_pass(state, step_aggregates), delta_columns
            )
        return network.named(
            state, (F.col("value") + F.col(latest_delta)).alias("value")
        )


def _extrapolate(state: DataFrame, delta_columns: list[str]) -> tuple[DataFrame, float]:
    """Apply a pass's deltas to the values, except the latest (the residual), and estimate the remaining error.

    Adding an extra multiple of a delta reduces the residual by that multiple of its difference from the next delta.
    """
    terms = [
        f"({older} - {newer})" for older, newer in zip(delta_columns, delta_columns[1:])
    ] + [delta_columns[-1]]
    upper_indices = np.triu_indices(len(terms))
    inner_products_sql = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(*upper_indices)
    )
    state, (inner_products,) = materialise_with_metrics(
        state, "values", F.expr(f"array({inner_products_sql})")
    )
    gram = np.zeros((len(terms), len(terms)))
    gram[upper_indices] = gram.T[upper_indices] = inner_products
    coefficients, error = _solve_extrapolation_coefficients(gram)
    value_sql = "value" + "".join(
        f" + {delta} * {1 + coefficient:.17e}"
        for delta, coefficient in zip(delta_columns, coefficients)
    )
    residual_sql = delta_columns[-1] + "".join(
        f" - {term} * {coefficient:.17e}"
        for term, coefficient in zip(terms, coefficients)
    )
    return (
        state.withColumns(
            {"value": F.expr(value_sql), delta_columns[-1]: F.expr(residual_sql)}
        ),
        error,
    )


def _solve_extrapolation_coefficients(gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the least-squares coefficients and error estimate from the Gram matrix of the differences and residual.

    The coefficients are zeroed unless they clearly reduce the residual, preserving the plain iteration's convergence.
    """
    norms = np.sqrt(np.diag(gram)[:-1]).clip(min=1e-100)
    scaled_coefficients = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(norms, norms), gram[:-1, -1] / norms, rcond=1e-13
    )[0]
    coefficients = scaled_coefficients / norms
    old_residual_sq = gram[-1, -1]
    new_residual_sq = gram[-1, -1] - coefficients @ gram[:-1, -1]
    if not new_residual_sq < old_residual_sq / 2:
        return np.zeros_like(coefficients), float(np.sqrt(old_residual_sq))
    # The correction gives the error-to-residual ratio. Normal equations are only reliable up to a 100x reduction.
    correction = np.append(coefficients.cumsum(), coefficients.sum())
    return coefficients, float(
        np.sqrt(
            max(correction @ gram @ correction, old_residual_sq)
            * max(new_residual_sq / old_residual_sq, 1e-4)
        )
    )
