"""Weighted PageRank with a configurable convergence tolerance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from broadsheet.operators.rows import union_all
from broadsheet.operators.skew import lookup_join, repeated_lookup
from broadsheet.storage.scratch import IterationCheckpointer, materialize

_STEPS_PER_CYCLE = 8
_RESIDUALS = [f"r{step}" for step in range(_STEPS_PER_CYCLE + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank over distinct directed edges ``node`` -> ``other`` with positive ``weight``.

    Returns ``node``, ``out_degree``, ``in_degree``, ``out_weight``, ``in_weight`` and ``score``. Scores sum
    to 1, and dangling nodes distribute their mass uniformly across all nodes.

    Scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``. Once every node's residual
    in that equation is within ``tolerance``, so is the relative error of its mass. Power iteration alone can
    take over a hundred passes to converge, so every few steps the iterates are combined by reduced rank
    extrapolation (Sidi, 2008). Only a few dozen sums per cycle are collected to the driver.
    """
    edges = materialize(edges.select("node", "other", "weight"))
    nodes = materialize(
        _aggregate_node_stats(edges).withColumn("id", monotonically_increasing_id())
    )
    state = nodes.selectExpr("id", "0D AS mass", "1D AS r0")
    widest_lookup = nodes.select("id", "out_degree").withColumns(
        dict.fromkeys(_RESIDUALS, lit(0.0))
    )
    with repeated_lookup(
        _links(edges, nodes, damping), ["id"], widest_lookup, "out_degree", ["target"]
    ) as join_state:
        max_residual, checkpointer = 1.0, IterationCheckpointer()
        while max_residual > tolerance:
            state, max_residual = _extrapolate(
                checkpointer.pass_on(_run_power_iterations(state, join_state))
            )
    score = col("mass") / state.agg(F.sum("mass")).scalar()
    return nodes.join(state.select("id", score.alias("score")), "id").drop("id")


def _aggregate_node_stats(edges: DataFrame) -> DataFrame:
    endpoints = array(
        struct("node", lit(True).alias("gives")),
        struct(col("other").alias("node"), lit(False).alias("gives")),
    )
    return (
        edges.select("weight", inline(endpoints))
        .groupBy("node")
        .agg(
            count_if("gives").alias("out_degree"),
            count_if(~col("gives")).alias("in_degree"),
            F.sum(when(col("gives"), col("weight")).otherwise(0)).alias("out_weight"),
            F.sum(when(col("gives"), 0).otherwise(col("weight"))).alias("in_weight"),
        )
    )


def _links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build ``id`` -> ``target`` links with damped transition weight ``share``, plus a null-share self-loop per node."""
    sources = nodes.select("node", "id", "out_weight", "out_degree")
    targets = nodes.selectExpr("node AS other", "id AS target", "in_degree")
    indexed_edges = lookup_join(edges, sources, ["node"], size="out_degree")
    indexed_edges = lookup_join(indexed_edges, targets, ["other"], size="in_degree")
    transitions = indexed_edges.select(
        "id", "target", (damping * col("weight") / col("out_weight")).alias("share")
    )
    return union_all([transitions, nodes.selectExpr("id", "id AS target")])


def _run_power_iterations(
    state: DataFrame, join_state: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each node's mass and its residual after 0, 1, ... steps. A step moves the residual into the mass.

    A node's earlier values are carried forward through its self-loop, so all steps form one linear query plan.
    """
    for prev_residual, next_residual in pairwise(_RESIDUALS):
        carry_exprs = [
            f"sum(if(share IS NULL, {name}, NULL)) AS {name}"
            for name in state.columns[1:]
        ]
        inflow_expr = f"coalesce(sum(share * {prev_residual}), 0D) AS {next_residual}"
        state = (
            join_state(state)
            .groupBy(col("target").alias("id"))
            .agg(*map(expr, [*carry_exprs, inflow_expr]))
        )
    return state


def _linear_combination_sql(coeffs: Sequence[float]) -> str:
    return " + ".join(
        f"{float(coeff)!r}D * {name}" for coeff, name in zip(coeffs, _RESIDUALS)
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the best linear combination of a cycle's iterates and its maximum absolute residual.

    Falls back to the last power iterate, which guarantees convergence, unless extrapolation lowers the L1 residual.
    """
    fallback_coeffs = np.eye(len(_RESIDUALS))[-1]
    candidates = [fallback_coeffs, _solve_min_residual_weights(iterates)]
    norms = iterates.selectExpr(
        *(
            f"array(sum(abs({_linear_combination_sql(coeffs)})), max(abs({_linear_combination_sql(coeffs)})))"
            for coeffs in candidates
        )
    ).first()
    (_, max_residual), coeffs = min(
        zip(norms, candidates), key=lambda candidate: candidate[0][0] or 0.0
    )
    mass_coeffs = 1 - np.cumsum(coeffs)
    state = iterates.selectExpr(
        "id",
        f"mass + {_linear_combination_sql(mass_coeffs)} AS mass",
        f"{_linear_combination_sql(coeffs)} AS r0",
    )
    return state, max_residual or 0.0


def _solve_min_residual_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the mass-scaled norm of the combined residuals."""
    size = len(_RESIDUALS)
    rows, columns = np.triu_indices(size)
    scaled = iterates.selectExpr(
        "*", f"greatest(1D, mass + {' + '.join(_RESIDUALS)}) AS scale"
    )
    inner_products = scaled.selectExpr(
        *(f"sum(r{row} * r{column} / scale)" for row, column in zip(rows, columns))
    )
    gram = np.zeros((size, size))
    gram[rows, columns] = gram[columns, rows] = [
        value or 0.0 for value in inner_products.first()
    ]
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(size)[-1]
    # A small ridge term keeps the system solvable when the residuals are linearly dependent.
    weights = (
        np.linalg.solve(gram / np.outer(norms, norms) + 1e-14 * np.eye(size), 1 / norms)
        / norms
    )
    return weights / weights.sum()
