"""Compare iterative graph algorithms with single-machine reference implementations on adversarial graphs."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from cofollow import schemas
from cofollow.graph import communities, cores, distances, groups, routes
from cofollow.graph.routes import Routes
from cofollow.graph.triangles import find_triangles
from cofollow.operators import overlap
from cofollow.operators.overlap import CoFollows
from cofollow.queries import graph_measures
from tests.archives import make_df, make_edge_case_tables
from tests.compare import assert_matches_sql, rows_of

PAIRS_SCHEMA = "a string, b string"


def build_adjacency(pairs):
    neighbours = defaultdict(set)
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def reference_k_cores(pairs):
    adjacency = build_adjacency(pairs)
    remaining = build_adjacency(pairs)
    core_number = 0
    rows = []
    while remaining:
        uid = min(remaining, key=lambda node: len(remaining[node]))
        core_number = max(core_number, len(remaining[uid]))
        rows.append((uid, len(adjacency[uid]), core_number))
        for neighbour in remaining.pop(uid):
            remaining[neighbour].discard(uid)
    return sorted(rows)


def reference_shortest_hops(sources, follows):
    visited = {uid: (0, uid) for uid in sources}
    while frontier := [
        (visited[a][0] + 1, visited[a][1], b)
        for a, b in follows
        if a in visited and b not in visited
    ]:
        for hops, nearest_source, uid in sorted(frontier):
            visited.setdefault(uid, (hops, nearest_source))
    return sorted(
        (uid, *visited.get(uid, (None, None))) for uid in build_adjacency(follows)
    )


def reference_label_propagation(fans):
    adjacency = build_adjacency(
        (a, b)
        for a, b in combinations(fans, 2)
        if len(fans[a] & fans[b]) > 2
        and 10 * len(fans[a] & fans[b]) >= len(fans[a] | fans[b])
    )
    labels = {uid: uid for uid in adjacency}
    for _ in range(10):
        votes = {
            uid: Counter(labels[voter] for voter in {uid, *adjacency[uid]})
            for uid in adjacency
        }
        labels = {
            uid: min((-n, label) for label, n in label_counts.items())[1]
            for uid, label_counts in votes.items()
        }
    sizes = Counter(labels.values())
    return sorted((uid, label, sizes[label]) for uid, label in labels.items())


def make_audience_df(spark, fans):
    edges = [
        (fan, uid, True, False) for uid, audience in fans.items() for fan in audience
    ]
    return make_df(
        spark, edges, "fan string, uid string, is_seed boolean, is_candidate boolean"
    )


@pytest.fixture
def mixed_pairs():
    """Return undirected edges combining a clique with a long tail, a star, a cycle and a random subgraph."""
    rng = random.Random(3)
    edges = [
        *combinations([f"k{n}" for n in range(6)], 2),
        *pairwise(["k0", *(f"t{n}" for n in range(14))]),
        *(("hub", f"r{n}") for n in range(60)),
        *pairwise("pqrstp"),
        *(rng.sample([f"r{n}" for n in range(40)], 2) for _ in range(90)),
    ]
    return sorted({tuple(sorted(pair)) for pair in edges})


def test_long_chain_is_one_component(spark):
    chain = [f"{n:04d}" for n in range(2000)]
    components = groups.find_connected_components(
        make_df(spark, [*pairwise(chain), ("9", "10")], PAIRS_SCHEMA)
    )
    assert rows_of(components) == sorted(
        [(uid, "0000", 2000) for uid in chain] + [("10", "10", 2), ("9", "10", 2)]
    )


def test_star_component_converges_in_two_steps(spark, monkeypatch):
    calls, original_both_ways = [], groups.both_ways
    monkeypatch.setattr(
        groups,
        "both_ways",
        lambda pairs: calls.append(pairs) or original_both_ways(pairs),
    )
    pairs = [*(("hub", f"leaf{n}") for n in range(5000)), ("x", "y"), ("z", "z")]
    sizes = (
        groups.find_connected_components(make_df(spark, pairs, PAIRS_SCHEMA))
        .groupBy("component", "component_size")
        .count()
    )
    assert rows_of(sizes) == [("hub", 5001, 5001), ("x", 2, 2), ("z", 1, 1)]
    assert len(calls) == 2


def test_core_numbers_match_reference(spark, mixed_pairs):
    assert rows_of(
        cores.compute_core_numbers(make_df(spark, mixed_pairs, PAIRS_SCHEMA))
    ) == reference_k_cores(mixed_pairs)


def test_core_numbers_of_long_cycle_with_long_tail(spark, mixed_pairs):
    tail, cycle = ([f"{name}{n}" for n in range(400)] for name in ("tail", "cycle"))
    pairs = [*mixed_pairs, *pairwise([cycle[-1], *cycle, *tail])]
    assert rows_of(
        cores.compute_core_numbers(make_df(spark, pairs, PAIRS_SCHEMA))
    ) == reference_k_cores(pairs)


def test_core_numbers_of_mutual_follows(spark, odd_archive):
    follows = set(make_edge_case_tables()["graph_follows"])
    mutual_pairs = [(a, b) for a, b in follows if a < b and (b, a) in follows]
    assert rows_of(
        graph_measures.mutual_follow_cores(spark, odd_archive)
    ) == reference_k_cores(mutual_pairs)


def test_each_triangle_is_found_once(spark, mixed_pairs):
    adjacency = build_adjacency(mixed_pairs)
    expected = sorted(
        (a, b, c) for a, b in mixed_pairs for c in adjacency[a] & adjacency[b] if b < c
    )
    assert (
        sorted(
            tuple(sorted(row))
            for row in rows_of(
                find_triangles(make_df(spark, mixed_pairs, PAIRS_SCHEMA))
            )
        )
        == expected
    )


def test_clique_triangles_are_distributed_across_partitions(spark):
    clique = make_df(spark, combinations(map(str, range(200)), 2), PAIRS_SCHEMA)
    partition_sizes = dict(
        rows_of(
            find_triangles(clique)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    )
    assert sum(partition_sizes.values()) == math.comb(200, 3) and max(
        partition_sizes.values()
    ) < 0.7 * math.comb(200, 3)


def test_hop_distances_have_no_depth_limit(spark):
    chain = [f"n{n:02d}" for n in range(20)]
    users = make_df(spark, [("alone", None, None, None)], schemas.USERS)
    hops = distances.compute_hop_distances(
        make_df(spark, [("n00",)], "uid string"),
        users,
        make_df(spark, pairwise(chain), schemas.FOLLOWS),
    )
    assert rows_of(hops) == [
        ("alone", None, None),
        *((uid, n, "n00") for n, uid in enumerate(chain)),
    ]


@pytest.mark.parametrize(
    ("length", "allowance", "most_steps"), [(600, 2_000_000, 18), (30, 0, 31)]
)
def test_shortcut_edges_reduce_iterations_on_long_chains(
    spark, monkeypatch, mixed_pairs, length, allowance, most_steps
):
    directed_chain, mutual_chain = (
        [f"{name}{n}" for n in range(length)] for name in ("a", "b")
    )
    follows = [
        *mixed_pairs,
        *pairwise(directed_chain),
        *pairwise(mutual_chain),
        *pairwise(mutual_chain[::-1]),
    ]
    follows += [
        ("a17", "b18"),
        ("b12", "a25"),
        ("a20", "a20"),
        ("a13", "hub"),
        ("nobody", "a28"),
    ]
    calls, original_send = [], Routes.send
    monkeypatch.setattr(distances, "_SHORTCUT_ALLOWANCE", allowance)
    monkeypatch.setattr(
        Routes,
        "send",
        lambda self, values: calls.append(self) or original_send(self, values),
    )
    sources = make_df(spark, [("a0",), ("b0",)], "uid string")
    hops = distances.compute_hop_distances(
        sources,
        make_df(spark, [], schemas.USERS),
        make_df(spark, follows, schemas.FOLLOWS),
    )
    assert rows_of(hops) == reference_shortest_hops(["a0", "b0"], follows)
    assert len(calls) <= most_steps


def test_communities_match_reference_with_high_degree_fans(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(overlap, "MAX_GIANTS", 20)
    rng = random.Random(2)
    # Bots split the streamers into five groups and regular fans split them into twelve, so both affect the labels.
    fans = {
        f"s{n}": {f"bot{n % 5}-{bot}" for bot in range(4) if rng.random() < 0.75}
        | {
            f"fan{n % 12}-{rng.randrange(30)}"
            for _ in range(rng.choice([0, 9, 16, 25]))
        }
        for n in range(140)
    }
    expected = reference_label_propagation(fans)
    assert len({community for _, community, _ in expected}) > 2
    assert (
        rows_of(communities.detect_audience_communities(make_audience_df(spark, fans)))
        == expected
    )


def test_communities_avoid_pairing_streamers_that_share_only_bots(spark, monkeypatch):
    fans = {
        f"s{n:04d}": {"bot0", "bot1", "bot2", *(f"fan{n}-{i}" for i in range(n % 3))}
        for n in range(6000)
    }
    path_counts, original_paths = [], CoFollows.paths
    monkeypatch.setattr(
        CoFollows,
        "paths",
        lambda self, seeds: path_counts.append(self.n_paths)
        or original_paths(self, seeds),
    )
    assert rows_of(
        communities.detect_audience_communities(make_audience_df(spark, fans))
    ) == [(uid, "s0000", 6000) for uid in fans]
    assert sum(path_counts) < 2 * 6000


def test_hub_edges_are_distributed_across_partitions(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(routes, "EDGES_PER_TASK", (400, 400))
    edges = make_df(
        spark,
        [("hub" if n % 3 else f"s{n}", f"r{n}") for n in range(3000)],
        PAIRS_SCHEMA,
    )
    with Routes(edges, "a", "b") as router:
        messages = router.send(edges.selectExpr("a AS uid").distinct())
        partition_sizes = dict(
            rows_of(
                messages.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        )
    assert (
        sum(partition_sizes.values()) == 3000 and max(partition_sizes.values()) < 1000
    )


def test_send_does_not_reshuffle_edges(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(routes, "EDGES_PER_TASK", (100, 100))
    edges = spark.range(1300).selectExpr("string(id) AS a", "string(-id) AS b")
    with Routes(edges, "a", "b") as router:
        assert router.send(edges.selectExpr("a AS uid")).rdd.getNumPartitions() == 13


def test_send_reuses_edge_sort_order(spark, no_broadcast, capsys):
    edges = spark.range(1300).selectExpr("string(id) AS a", "string(-id) AS b")
    with Routes(edges, "a", "b") as router:
        messages = router.send(edges.selectExpr("a AS uid"))
        assert len(messages.collect()) == 1300
        messages.explain()
    plan_above_scan = capsys.readouterr().out.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_scan and "Sort [" not in plan_above_scan


def test_splitting_hub_edges_preserves_hits_scores(spark, odd_archive, monkeypatch):
    monkeypatch.setattr(routes, "EDGES_PER_TASK", (100, 100))
    scores = graph_measures.hubs_and_authorities(spark, odd_archive)
    assert_matches_sql(
        scores.toArrow(), odd_archive, graph_measures.HUBS_AND_AUTHORITIES_SQL
    )
