"""Queries for graph snapshots and graph-wide metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cofollow.functions.calendar import day_key
from cofollow.graph import groups, influence
from cofollow.graph.communities import detect_audience_communities
from cofollow.graph.cores import compute_core_numbers
from cofollow.graph.distances import compute_hop_distances
from cofollow.graph.structure import compute_account_degrees, find_mutual_follows
from cofollow.graph.triangles import count_triangles
from cofollow.operators.dates import with_run_time
from cofollow.operators.roles import (
    select_active_fans,
    select_eligible_candidates,
    filter_follows_by_fans,
)
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.sources import graph as snapshots

_ACCOUNTS = "accounts AS (SELECT uid FROM graph_users UNION SELECT unnest([src, dst]) FROM graph_follows)"
_FRIENDS = """
friends AS (
    SELECT f.src AS a, f.dst AS b FROM graph_follows f JOIN graph_follows g ON (f.src, f.dst) = (g.dst, g.src)
    WHERE f.src <> f.dst)"""
_SMALLEST_CONNECTED = """
labels (uid, label) USING KEY (uid) AS (
    SELECT DISTINCT a, a FROM {links}
    UNION ALL
    SELECT b, min(sent.label) FROM labels sent JOIN {links} ON a = sent.uid JOIN recurring.labels held ON held.uid = b
    WHERE sent.label < held.label GROUP BY b)"""


def write_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write a graph snapshot and return the edges read back from it."""
    return _round_trip_snapshot(spark, folder)[1]


WRITE_GRAPH_SQL = "SELECT src, dst FROM graph_follows"


def read_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users from the latest complete snapshot."""
    return _round_trip_snapshot(spark, folder)[0]


READ_GRAPH_SQL = "SELECT uid, last_active_ms, user_level, flag FROM graph_users"


def snapshot_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's degrees from a new snapshot and add the run timestamp.

    Edge endpoints without a user record have ``known`` set to false.
    """
    archive = Archive(spark, folder)
    return with_run_time(
        compute_account_degrees(*_round_trip_snapshot(spark, folder), archive.since_ms),
        as_of=archive.run_start + timedelta(hours=6),
    )


SNAPSHOT_GRAPH_SQL = f"""
WITH {sql.RANKING_CTES}, {_ACCOUNTS}, {_FRIENDS}
SELECT uid, uid IN (SELECT uid FROM graph_users) AS known,
       (SELECT count(*) FROM graph_follows WHERE dst = uid) AS n_fans,
       (SELECT count(*) FROM fan_edges WHERE dst = uid) AS n_active_fans,
       (SELECT count(*) FROM graph_follows WHERE src = uid) AS n_followed,
       (SELECT count(*) FROM friends WHERE a = uid) AS n_mutual,
       '202401310600' AS run_stamp, 1706680800000 AS run_ms
FROM accounts"""


def follow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank using 20 iterations."""
    return influence.compute_pagerank(*Archive(spark, folder).graph())


_PAGERANK_STEP = """,
scores_{after} AS MATERIALIZED (
    SELECT uid, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores_{before} ANTI JOIN shares ON src = uid))
                / (SELECT count(*) FROM accounts) + 0.85 * coalesce(received, 0) AS score
    FROM accounts LEFT JOIN (
        SELECT dst, sum(score * share) AS received FROM shares JOIN scores_{before} ON uid = src GROUP BY dst
    ) ON dst = uid)"""

FOLLOW_PAGERANK_SQL = f"""
WITH {_ACCOUNTS},
shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM graph_follows),
scores_0 AS (SELECT uid, 1 / count(*) OVER () AS score FROM accounts)
{"".join(_PAGERANK_STEP.format(before=step, after=step + 1) for step in range(20))}
SELECT * FROM scores_20"""


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS hub scores for active fans and authority scores for the streamers they follow."""
    archive = Archive(spark, folder)
    users, follows = archive.graph()
    return influence.hubs_and_authorities(
        filter_follows_by_fans(follows, select_active_fans(users, archive.since_ms))
    )


_HUBS_STEP = """,
authorities_{after} AS MATERIALIZED (
    SELECT dst AS uid, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM fan_edges JOIN hubs_{before} h ON h.uid = src GROUP BY dst),
hubs_{after} AS MATERIALIZED (
    SELECT src AS uid, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM fan_edges JOIN authorities_{after} a ON a.uid = dst GROUP BY src)"""

HUBS_AND_AUTHORITIES_SQL = f"""
WITH {sql.RANKING_CTES},
hubs_0 AS (SELECT DISTINCT src AS uid, 1::DOUBLE AS hub FROM fan_edges)
{"".join(_HUBS_STEP.format(before=step, after=step + 1) for step in range(10))}
SELECT uid, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM hubs_10 FULL JOIN authorities_10 USING (uid)"""


def hops_from_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's hop distance from the nearest eligible candidate, as a trust signal."""
    archive = Archive(spark, folder)
    users, follows = archive.graph()
    return compute_hop_distances(
        select_eligible_candidates(users, archive.since_ms), users, follows
    )


HOPS_FROM_CANDIDATES_SQL = f"""
WITH RECURSIVE {sql.RANKING_CTES}, {_ACCOUNTS},
reached (uid, hops, nearest_uid) USING KEY (uid) AS (
    SELECT uid, 0, uid FROM candidates
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_uid) FROM reached JOIN graph_follows ON src = uid
    WHERE dst NOT IN (SELECT uid FROM recurring.reached) GROUP BY dst)
SELECT uid, hops, nearest_uid FROM accounts LEFT JOIN reached USING (uid)"""


def mutual_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Count mutual-follow triangles per account to distinguish dense social clusters from audiences."""
    return count_triangles(find_mutual_follows(Archive(spark, folder).follows()))


MUTUAL_TRIANGLES_SQL = f"""
WITH {_FRIENDS},
closed AS (
    SELECT x.a, count(*) AS n FROM friends x JOIN friends y ON x.a = y.a AND x.b < y.b
    JOIN friends z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT a AS uid, count(*) AS n_friends, coalesce(any_value(n), 0) AS n_triangles,
       n_triangles / nullif(n_friends * (n_friends - 1) / 2, 0) AS clustering
FROM friends LEFT JOIN closed USING (a) GROUP BY a"""


def mutual_follow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the mutual-follow graph."""
    return groups.find_connected_components(
        find_mutual_follows(Archive(spark, folder).follows())
    )


MUTUAL_FOLLOW_COMPONENTS_SQL = f"""
WITH RECURSIVE {_FRIENDS}, {_SMALLEST_CONNECTED.format(links="friends")}
SELECT uid, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM labels"""


def mutual_follow_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's k-core number in the mutual-follow graph to detect dense follow-for-follow rings."""
    return compute_core_numbers(find_mutual_follows(Archive(spark, folder).follows()))


def shared_address_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find rings of accounts linked by shared login IP addresses, which may indicate follower farms."""
    return groups.find_shared_address_rings(
        Archive(spark, folder).activity(details=True)
    )


SHARED_ADDRESS_RINGS_SQL = f"""
WITH RECURSIVE {sql.ACTIVITY_CTES},
uses AS (
    FROM (SELECT DISTINCT uid, {sql.trim_sql("split_part(ip, ',', 1)")} AS address FROM activity)
    WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) BETWEEN 2 AND 20),
links AS (SELECT x.uid AS a, y.uid AS b FROM uses x JOIN uses y USING (address)),
{_SMALLEST_CONNECTED.format(links="links")}
SELECT uid, label AS ring, count(*) OVER (PARTITION BY label) AS ring_size FROM labels"""


def streamer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of streamers with similar audiences using 10 iterations of label propagation."""
    return detect_audience_communities(Archive(spark, folder).audience())


_VOTING_STEP = """,
labels_{after} AS MATERIALIZED (
    SELECT b AS uid, label FROM voters JOIN labels_{before} l ON l.uid = a GROUP BY b, label
    QUALIFY row_number() OVER (PARTITION BY b ORDER BY count(*) DESC, label) = 1)"""

STREAMER_COMMUNITIES_SQL = f"""
WITH {sql.RANKING_CTES},
sized AS (SELECT src, uid, n_fans FROM fan_edges JOIN audiences ON uid = dst SEMI JOIN seeds USING (uid)),
neighbours AS (
    SELECT x.uid AS a, y.uid AS b FROM sized x JOIN sized y USING (src) WHERE x.uid <> y.uid
    GROUP BY x.uid, y.uid, x.n_fans, y.n_fans HAVING count(*) > 2 AND 10 * count(*) >= x.n_fans + y.n_fans - count(*)),
voters AS (SELECT a, b FROM neighbours UNION SELECT a, a FROM neighbours),
labels_0 AS (SELECT DISTINCT a AS uid, a AS label FROM neighbours)
{"".join(_VOTING_STEP.format(before=step, after=step + 1) for step in range(10))}
SELECT uid, label AS community, count(*) OVER (PARTITION BY label) AS community_size FROM labels_10"""


def _round_trip_snapshot(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, folder)
    root = archive.scratch("snapshots")
    snapshots.write_graph(*archive.graph(), root, day_key(archive.run_date))
    return snapshots.read_graph(spark, root)
