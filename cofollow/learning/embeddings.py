"""Low-dimensional streamer embeddings that capture audience similarity."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.graph.routes import Routes
from cofollow.operators.roles import MIN_LEVEL, compute_audience_sizes
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary
from cofollow.storage.tables import write_versioned_table


def train_streamer_embeddings(
    users: DataFrame,
    follows: DataFrame,
    folder: str,
    n_dimensions: int = 16,
    n_iterations: int = 2,
    min_level: int = MIN_LEVEL,
) -> DataFrame:
    """Compute and save ``uid, n_fans, embedding`` for every user at or above ``min_level``, including inactive ones.

    The vectors span the leading singular subspace of the fan-by-streamer matrix, computed by randomised
    subspace iteration (Halko et al., "Finding structure with randomness", 2011). Edge weights are normalised by
    the degrees of both endpoints, so that neither popular streamers nor bots dominate. Embeddings are L2-normalised,
    so their dot product is the cosine similarity. Streamers without fans get a zero vector.
    """
    streamers = users.filter(F.col("user_level") >= min_level).select("uid")
    all_edges = follows.selectExpr("src AS fan", "dst AS uid")
    audience_sizes = materialize(
        compute_audience_sizes(all_edges).join(streamers, "uid", "left_semi")
    )
    edges = all_edges.join(audience_sizes, "uid")
    edges_with_degrees = join_skewed_to_summary(
        edges, edges.groupBy("fan").count(), "fan"
    )
    weighted_edges = materialize(
        edges_with_degrees.selectExpr(
            "fan", "uid", "1 / sqrt(double(n_fans) * count) AS weight"
        )
    )

    dim_cols = [f"x{i}" for i in range(n_dimensions)]
    vectors = audience_sizes.selectExpr(
        "uid", *(f"xxhash64('{col}', uid) / {2**63}D AS {col}" for col in dim_cols)
    )
    with Routes(weighted_edges, "uid", "fan") as to_fans, Routes(
        weighted_edges, "fan", "uid"
    ) as to_streamers:
        for _ in range(n_iterations):
            for routes in (to_fans, to_streamers) * 2:
                vectors = (
                    routes.send(vectors)
                    .groupBy("uid")
                    .agg(*(F.expr(f"sum(weight * {col}) AS {col}") for col in dim_cols))
                )
            vectors = _orthonormalise(materialize(vectors), dim_cols)

    l2_norm = F.sqrt(F.expr(" + ".join(f"{col} * {col}" for col in dim_cols)))
    streamer_vectors = (
        streamers.join(audience_sizes, "uid", "left")
        .join(vectors, "uid", "left")
        .withColumn("length", l2_norm)
    )
    normalised_sql = ", ".join(
        f"float(coalesce(try_divide({col}, length), 0))" for col in dim_cols
    )
    embeddings = streamer_vectors.selectExpr(
        "uid", "coalesce(n_fans, 0) AS n_fans", f"array({normalised_sql}) AS embedding"
    )
    return write_versioned_table(embeddings, folder)


def _orthonormalise(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Orthonormalise the columns, ordered by descending singular value. Only the small Gram matrix is collected."""
    by_axis = vectors.selectExpr(
        "*", f"posexplode(array({', '.join(dim_cols)})) AS (axis, value)"
    ).groupBy("axis")
    gram = np.zeros((len(dim_cols), len(dim_cols)))
    for row_index, *dot_products in by_axis.agg(
        *(F.expr(f"sum(value * {col})") for col in dim_cols)
    ).collect():
        gram[row_index] = dot_products
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    # If the matrix rank is below the number of dimensions, the trailing dimensions stay zero.
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[0]
    whitening_matrix = eigenvectors * np.divide(
        1, np.sqrt(eigenvalues), out=np.zeros_like(eigenvalues), where=is_nonzero
    )
    projection_exprs = (
        " + ".join(
            f"{coefficient:.17e} * {col}"
            for coefficient, col in zip(coefficients, dim_cols, strict=True)
        )
        for coefficients in whitening_matrix.T
    )
    return vectors.selectExpr(
        "uid",
        *(
            f"{expr} AS {col}"
            for expr, col in zip(projection_exprs, dim_cols, strict=True)
        ),
    )
