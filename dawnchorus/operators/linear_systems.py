"""Solve sparse normal equations of any size with Jacobi-preconditioned conjugate gradients.

Uses the recurrences of Chronopoulos and Gear (1989), which need one matrix-vector product and one
reduction per iteration. Systems that fit in a single task are solved there, saving a Spark job per
iteration. Larger systems store the vectors in a DataFrame and compute the product with a join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join
from dawnchorus.sources.scratch import iterate, stage, stage_with_count

ENTRIES_PER_TASK = 2_000_000
# Convergence threshold for the residual, relative to the initial residual.
_TOLERANCE = 1e-11
_VECTORS = ["solution", "residual", "heading", "effect"]


@dataclass
class _SolverState:
    """Scalar state carried between conjugate gradient iterations."""

    first_size: float | None = None
    size: float = np.inf
    length: float = 1.0

    def step[V: (np.ndarray, Column)](
        self,
        vectors: list[V],
        preconditioned: V,
        product: V,
        size: float,
        curvature: float,
    ) -> list[V] | None:
        """Return the next iteration's ``_VECTORS``, or None on convergence.

        ``preconditioned`` is the residual divided by the diagonal, and ``product`` is the matrix
        times that vector. ``size`` and ``curvature`` are the inner products of ``preconditioned``
        with the residual and with ``product``, respectively.
        """
        self.first_size = size if self.first_size is None else self.first_size
        if size <= _TOLERANCE**2 * self.first_size:
            return None
        beta = size / self.size
        if not (denominator := curvature - beta * size / self.length) > 0:
            raise ArithmeticError("The equations have no solution within the tolerance")
        (solution, residual, direction, direction_product), self.size, self.length = (
            vectors,
            size,
            size / denominator,
        )
        direction = preconditioned + direction * beta
        direction_product = product + direction_product * beta
        return [
            solution + direction * self.length,
            residual - direction_product * self.length,
            direction,
            direction_product,
        ]


def _solve_in_task(unknowns: DataFrame, entries: DataFrame) -> DataFrame:
    def solve_system(terms: pa.Table, matrix: pa.Table) -> pa.Table:
        row_indices, col_indices = (
            pc.index_in(matrix[name], terms["term"]).to_numpy()
            for name in ("term", "other")
        )
        values = matrix["value"].to_numpy()
        diagonal = terms["diagonal"].to_numpy()
        zeros = np.zeros(len(terms))
        solver = _SolverState()
        next_vectors = [zeros, terms["target"].to_numpy(), zeros, zeros]
        while next_vectors:
            vectors = next_vectors
            preconditioned = next_vectors[1] / diagonal
            product = np.bincount(
                row_indices, values * preconditioned[col_indices], len(terms)
            )
            inner_products = preconditioned @ vectors[1], preconditioned @ product
            next_vectors = solver.step(
                vectors, preconditioned, product, *inner_products
            )
        return pa.table({"term": terms["term"], "solution": vectors[0]})

    unknowns, entries = (
        df.groupBy(F.lit("all").alias("group")) for df in (unknowns, entries)
    )
    return unknowns.cogroup(entries).applyInArrow(
        solve_system, "term string, solution double"
    )


def _solve_distributed(unknowns: DataFrame, entries: DataFrame) -> DataFrame:
    solver = _SolverState()
    preconditioned = F.expr("residual / diagonal")
    product = F.col("product")

    def with_product(state: DataFrame) -> DataFrame:
        factors = state.select(
            F.col("term").alias("other"), preconditioned.alias("factor")
        )
        weighted = lookup_join(entries, factors, "other", "inner", spread_by="term")
        products = weighted.groupBy("term").agg(
            F.expr("sum(value * factor) AS product")
        )
        return state.drop("product").join(products, "term")

    def run_iteration(state: DataFrame) -> DataFrame | None:
        inner_products = (
            F.zeroifnull(F.sum(preconditioned * vector))
            for vector in (F.col("residual"), product)
        )
        vectors = [F.col(name) for name in _VECTORS]
        next_vectors = solver.step(
            vectors, preconditioned, product, *state.agg(*inner_products).first()
        )
        return next_vectors and with_product(
            state.withColumns(dict(zip(_VECTORS, next_vectors)))
        )

    initial_vectors = dict.fromkeys(_VECTORS, F.lit(0.0)) | {
        "residual": F.col("target")
    }
    return iterate(
        with_product(unknowns.withColumns(initial_vectors)), run_iteration
    ).select("term", "solution")


def solve(entries: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve ``Ax = b`` with ``target`` as ``b``, returning the ``solution`` for each ``term``.

    ``entries`` holds the matrix in coordinate format: one ``value`` per distinct pair of the string
    columns ``term`` and ``other``. The matrix must be symmetric and positive semidefinite, with a
    positive diagonal. If there are multiple solutions, one of them is returned.
    """
    entries, num_entries = stage_with_count(
        entries.selectExpr("term", "other", "double(value) AS value")
    )
    diagonal = entries.filter("term = other").selectExpr("term", "value AS diagonal")
    unknowns = stage(diagonal.join(targets, "term", "left").fillna(0.0, "target"))
    return (_solve_in_task if num_entries <= ENTRIES_PER_TASK else _solve_distributed)(
        unknowns, entries
    )
