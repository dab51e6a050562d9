"""Triangle enumeration and counting in an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.graph.structure import count_friends
from cofollow.scaling.scratch import materialize, materialize_with_metrics
from cofollow.scaling.skew import join_skewed_to_summary, compute_task_count

# Minimum and maximum number of neighbour comparisons per task.
COMPARISONS_PER_TASK = (100_000, 50_000_000)


def find_triangles(pairs: DataFrame) -> DataFrame:
    """Return one row ``a, b, c`` per triangle, given distinct undirected edges ``a, b``."""
    return _find_triangles_by_edge(pairs).selectExpr("a", "b", "explode(thirds) AS c")


def count_triangles(pairs: DataFrame) -> DataFrame:
    """Return ``uid, n_friends, n_triangles`` and ``clustering``, the local clustering coefficient."""
    pairs = materialize(pairs)
    # Both endpoints get the edge's whole triangle count at once, so only third vertices need a row per triangle.
    vertices = _find_triangles_by_edge(pairs).selectExpr(
        "size(thirds) AS n", "posexplode(array(a, b) || thirds) AS (place, uid)"
    )
    triangle_counts = vertices.groupBy("uid").agg(
        F.expr("sum(IF(place < 2, n, 1)) AS n_triangles")
    )
    accounts = count_friends(pairs).join(triangle_counts, "uid", "left").fillna(0)
    return accounts.withColumn(
        "clustering", F.expr("try_divide(2 * n_triangles, n_friends * (n_friends - 1))")
    )


def _find_triangles_by_edge(pairs: DataFrame) -> DataFrame:
    """Return ``a, b, thirds``, assigning each triangle to one edge and listing its third vertex in ``thirds``.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. This bounds every
    out-degree by sqrt(2 x edges), even for hubs. An edge's triangles are then the intersection
    of its endpoints' adjacency lists, so open wedges are never generated.
    """
    degrees = count_friends(pairs)
    edges_with_degrees = join_skewed_to_summary(
        join_skewed_to_summary(pairs, degrees.toDF("a", "n_a"), "a"),
        degrees.toDF("b", "n_b"),
        "b",
    )
    is_forward = "(n_a < n_b OR n_a = n_b AND a < b)"
    oriented_edges = edges_with_degrees.selectExpr(
        f"IF({is_forward}, a, b) AS a", f"IF({is_forward}, b, a) AS b"
    )
    adjacency, metrics = materialize_with_metrics(
        oriented_edges.groupBy("a").agg(F.collect_list("b").alias("from_a")),
        comparisons="bigint(sum(pow(size(from_a), 2)))",
    )
    # A dense subgraph is small on disk but expensive to process, so derive the task count from the comparison count.
    n_tasks = compute_task_count(
        pairs.sparkSession, metrics["comparisons"] or 0, *COMPARISONS_PER_TASK
    )
    candidate_edges = (
        adjacency.filter("size(from_a) > 1")
        .repartition(n_tasks, "a")
        .withColumn("b", F.explode("from_a"))
    )
    edges_with_neighbours = candidate_edges.join(adjacency.toDF("b", "from_b"), "b")
    return edges_with_neighbours.selectExpr(
        "a", "b", "array_intersect(from_a, from_b) AS thirds"
    )
