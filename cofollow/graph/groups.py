"""Connected components, and rings of accounts linked by shared IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.text import trimmed
from cofollow.graph.structure import both_ways
from cofollow.scaling.scratch import IterationState, materialize
from cofollow.scaling.skew import join_skewed_to_summary

# An IP address used by more accounts than this is treated as a public gateway and ignored.
MAX_SHARING = 20


def find_connected_components(pairs: DataFrame, name: str = "component") -> DataFrame:
    """Return ``uid``, component id (column ``name``) and component size for the undirected edges ``a, b``.

    The component id is the smallest ``uid`` in the component. Uses randomized contraction: each step
    merges every node into the neighbour with the smallest hash (Boegeholz et al., "In-database
    connected component analysis", 2020). The graph shrinks by a constant factor per step, so even
    a long chain converges in O(log n) steps. On alternate steps a node cannot select itself, so all
    leaves of a hub merge at once and a star of any size takes two steps.
    """
    iteration_state = IterationState()
    contractions = []
    pairs, metrics = iteration_state.advance_with(
        pairs.select("a", "b"), size="count(*)"
    )
    while metrics["size"]:
        own_priority, neighbour_priority = (
            _random_priority_sql(endpoint, len(contractions)) for endpoint in ("a", "b")
        )
        priority = (
            f"least({own_priority}, {neighbour_priority})"
            if len(contractions) % 2
            else neighbour_priority
        )
        candidates = both_ways(pairs).selectExpr("a AS uid", f"{priority} AS lot")
        leaders = materialize(
            candidates.groupBy("uid").agg(F.expr("min(lot).node AS leader"))
        )
        contractions.append(leaders)
        contracted_edges = (
            pairs.join(leaders.toDF("a", "x"), "a")
            .join(leaders.toDF("b", "y"), "b")
            .filter("x != y")
        )
        pairs, metrics = iteration_state.advance_with(
            contracted_edges.selectExpr(
                "least(x, y) AS a", "greatest(x, y) AS b"
            ).distinct(),
            size="count(*)",
        )

    roots = pairs.toDF("uid", "root").limit(0)
    for leaders in reversed(contractions):
        resolved = join_skewed_to_summary(
            leaders, roots.toDF("leader", "root"), "leader", "left"
        )
        roots = resolved.selectExpr("uid", "coalesce(root, leader) AS root")
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("uid").alias(name), F.count("*").alias(f"{name}_size")
    )
    return join_skewed_to_summary(roots, components, "root").drop("root")


def find_shared_address_rings(
    activity: DataFrame, max_users_per_address: int = MAX_SHARING
) -> DataFrame:
    """Return ``uid, ring, ring_size`` for accounts transitively connected by shared client IP addresses."""
    address = trimmed(F.substring_index("ip", ",", 1))
    user_addresses = materialize(
        activity.select("uid", address.alias("address"))
        .filter("address != ''")
        .distinct()
    )
    address_stats = user_addresses.groupBy("address").agg(
        F.count("*").alias("n_users"), F.min("uid").alias("first_uid")
    )
    links = join_skewed_to_summary(
        user_addresses,
        address_stats.filter(F.col("n_users").between(2, max_users_per_address)),
        "address",
    )
    return find_connected_components(
        links.filter("uid != first_uid").selectExpr("first_uid AS a", "uid AS b"),
        "ring",
    )


def _random_priority_sql(node: str, step: int) -> str:
    """Return SQL for a node's pseudorandom priority, seeded by ``step`` and deterministic across retries."""
    return f"named_struct('hash', xxhash64({step}, {node}), 'node', {node})"
