"""Solver for sparse, symmetric, positive definite linear systems stored as DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.storage.scratch import materialize


def _with_matrix_vector_product(state: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Add an ``image`` column with the product of the matrix and the ``direction`` vector."""
    off_diagonal_sums = (
        off_diagonal.join(
            state.select(F.col("id").alias("other"), "direction"), "other"
        )
        .groupBy("id")
        .agg(F.sum(F.col("weight") * F.col("direction")).alias("image"))
    )
    matvec = F.col("diagonal") * F.col("direction") + F.zeroifnull("image")
    return state.join(off_diagonal_sums, "id", "left").withColumn("image", matvec)


def solve(
    unknowns: DataFrame, off_diagonal: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Return the ``solution`` for each ``id``, with a residual norm of at most ``tolerance``.

    ``unknowns`` has a string ``id``, the ``diagonal`` entry and the right-hand side ``target``.
    ``off_diagonal`` has ``id``, ``other`` and ``weight`` for each non-zero off-diagonal entry, in
    both the upper and lower triangles.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner. Each iteration
    materializes one table and collects one row of sums, which also gives the next residual's
    preconditioned norm.
    """
    diagonal = F.col("diagonal")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    products = residual * residual, residual * matvec, matvec * matvec
    terms = [
        residual * residual,
        direction * matvec,
        *(product / diagonal for product in products),
    ]
    off_diagonal = materialize(off_diagonal, "matrix")
    state = unknowns.select("id", "diagonal", F.col("target").alias("residual"))
    state = state.withColumns(
        {"solution": F.lit(0.0), "direction": residual / diagonal}
    )
    while True:
        state = materialize(_with_matrix_vector_product(state, off_diagonal), "step")
        r_dot_r, p_dot_ap, r_dot_z, z_dot_ap, scaled_ap_dot_ap = state.agg(
            *map(F.sum, terms)
        ).first()
        if not r_dot_r or r_dot_r <= tolerance**2:
            return state.select("id", "solution")
        if not p_dot_ap > 0:
            raise ArithmeticError("The matrix is not positive definite.")

        alpha = r_dot_z / p_dot_ap
        beta = (r_dot_z - 2 * alpha * z_dot_ap + alpha**2 * scaled_ap_dot_ap) / r_dot_z
        next_residual = residual - matvec * alpha
        state = state.withColumns(
            {
                "solution": F.col("solution") + direction * alpha,
                "residual": next_residual,
                "direction": next_residual / diagonal + direction * beta,
            }
        ).drop("image")
