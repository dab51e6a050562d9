"""Repeated message passing over a fixed set of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.scaling.skew import compute_salt_bucket_counts, compute_task_count

# Minimum and maximum number of edges per task.
EDGES_PER_TASK = (20_000, 5_000_000)
# Number of iteration steps chained into one query plan before the result is materialized.
STEPS_PER_PLAN = 4

_PIECE = ["sender", "piece"]


class Routes:
    """Cached edges, partitioned and sorted by sender once so that each iteration shuffles only the values.

    High-degree senders are salted to spread their edges across tasks, and their values are replicated per salt bucket.
    Use as a context manager to unpersist the edges on exit.
    """

    def __init__(self, edges: DataFrame, sender_col: str, receiver_col: str):
        renamed_edges = edges.withColumnRenamed(sender_col, "sender").withColumnRenamed(
            receiver_col, "uid"
        )
        self.n_edges = renamed_edges.count()
        n_tasks = compute_task_count(edges.sparkSession, self.n_edges, *EDGES_PER_TASK)
        self._pieces = compute_salt_bucket_counts(
            renamed_edges, "sender", self.n_edges / n_tasks
        )
        salted_edges = renamed_edges.withColumn(
            "piece", F.pmod(F.hash("uid"), self._pieces)
        )
        self._edges = (
            salted_edges.repartition(n_tasks, *_PIECE)
            .sortWithinPartitions(_PIECE)
            .persist()
        )
        # Populate the cache eagerly. Until then the planner does not know its partitioning and would add a shuffle.
        self._edges.count()

    def __enter__(self) -> "Routes":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Emit each row of ``values`` once per outgoing edge of its ``uid``, replacing ``uid`` with the receiver."""
        sender_values = values.withColumnRenamed("uid", "sender")
        replicated_values = sender_values.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )
        return self._edges.join(replicated_values, _PIECE).drop(*_PIECE)
