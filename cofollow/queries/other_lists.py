"""Alternatives to the weekly recommendation lists, with different scoring methods and target users."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.analytics.activity import get_latest_countries
from cofollow.graph.groups import find_shared_address_rings
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.queries.graph_measures import SHARED_ADDRESS_RINGS_SQL
from cofollow.recommenders import enrichment, random_walk, rescoring, rules, viewers


def recommend_by_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank candidates by audience Jaccard similarity so the largest accounts do not dominate every list."""
    archive = Archive(spark, folder)
    return rescoring.recommend_by_jaccard(*archive.graph(), archive.since_ms)


RECOMMEND_BY_JACCARD_SQL = f"""
WITH {sql.RANKING_CTES}
SELECT p.*, overlap / (a.n_fans + c.n_fans - overlap) AS score,
       row_number() OVER (PARTITION BY p.uid ORDER BY score DESC, rec_uid) AS rank
FROM pairs p JOIN audiences a ON a.uid = p.uid JOIN audiences c ON c.uid = p.rec_uid
WHERE overlap > 2 AND NOT EXISTS (FROM graph_follows WHERE src = p.uid AND dst = p.rec_uid)
QUALIFY rank <= 30"""


def recommend_weighted_fans(spark: SparkSession, folder: str) -> DataFrame:
    """Rank candidates by audience overlap, weighting each shared fan by inverse out-degree."""
    archive = Archive(spark, folder)
    return rescoring.recommend_weighted_fans(*archive.graph(), archive.since_ms)


RECOMMEND_WEIGHTED_FANS_SQL = f"""
WITH {sql.RANKING_CTES},
weights AS (SELECT src AS fan, 1000000 // count(*) AS weight FROM graph_follows GROUP BY src)
SELECT uid, rec_uid, count(*) AS overlap, sum(weight)::BIGINT AS score,
       row_number() OVER (PARTITION BY uid ORDER BY score DESC, rec_uid) AS rank
FROM paths JOIN weights USING (fan) GROUP BY uid, rec_uid HAVING overlap > 2 QUALIFY rank <= 30"""


def recommend_one_vote_per_ring(spark: SparkSession, folder: str) -> DataFrame:
    """Rank candidates by audience overlap, counting accounts linked by shared IP addresses as one fan."""
    archive = Archive(spark, folder)
    rings = find_shared_address_rings(archive.activity(details=True))
    return rescoring.recommend_one_vote_per_ring(
        *archive.graph(), rings, archive.since_ms
    )


RECOMMEND_ONE_VOTE_PER_RING_SQL = f"""
WITH {sql.RANKING_CTES},
votes AS (
    SELECT DISTINCT coalesce(ring, src) AS voter, dst
    FROM fan_edges LEFT JOIN ({SHARED_ADDRESS_RINGS_SQL}) ON uid = src)
SELECT a.dst AS uid, c.dst AS rec_uid, count(*) AS overlap,
       row_number() OVER (PARTITION BY a.dst ORDER BY overlap DESC, c.dst) AS rank
FROM votes a JOIN votes c USING (voter)
WHERE a.dst <> c.dst AND a.dst IN (SELECT uid FROM seeds) AND c.dst IN (SELECT uid FROM candidates)
GROUP BY a.dst, c.dst HAVING overlap > 2 QUALIFY rank <= 30"""


def recommend_for_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Build a personalized list for each active viewer by merging the lists of the streamers they follow."""
    archive = Archive(spark, folder)
    return viewers.recommend_for_viewers(*archive.graph(), archive.since_ms)


RECOMMEND_FOR_VIEWERS_SQL = f"WITH {sql.VIEWER_LISTS_CTES} SELECT * FROM viewer_lists"


def recommend_friends_of_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend candidates followed by the accounts each active user follows."""
    archive = Archive(spark, folder)
    return viewers.recommend_friends_of_friends(*archive.graph(), archive.since_ms)


RECOMMEND_FRIENDS_OF_FRIENDS_SQL = f"""
WITH {sql.RANKING_CTES}
SELECT a.src AS uid, rec_uid, count(*) AS n_links,
       row_number() OVER (PARTITION BY a.src ORDER BY n_links DESC, rec_uid) AS rank
FROM fan_edges a JOIN to_candidates b ON a.dst = b.src
WHERE a.src <> rec_uid AND NOT EXISTS (FROM graph_follows f WHERE f.src = a.src AND f.dst = rec_uid)
GROUP BY a.src, rec_uid HAVING n_links > 2 QUALIFY rank <= 30"""


def fill_short_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Pad the weekly lists up to 30 items with the most-followed candidates in each seed's country."""
    archive = Archive(spark, folder)
    countries = get_latest_countries(archive.activity(details=True))
    return enrichment.fill_short_lists(*archive.graph(), countries, archive.since_ms)


FILL_SHORT_LISTS_SQL = f"""
WITH {sql.RANKING_CTES}, {sql.ACTIVITY_CTES},
offers AS (
    SELECT uid, rec_uid, 'overlap' AS origin, overlap AS merit FROM ranked
    UNION ALL
    SELECT s.uid, c.uid, 'country', coalesce(n_fans, 0)
    FROM countries s JOIN countries c USING (country) LEFT JOIN audiences a ON a.uid = c.uid
    WHERE s.uid <> c.uid AND s.uid IN (SELECT uid FROM seeds) AND c.uid IN (SELECT uid FROM candidates)
      AND NOT EXISTS (FROM ranked r WHERE r.uid = s.uid AND r.rec_uid = c.uid))
SELECT uid, rec_uid, row_number() OVER (PARTITION BY uid ORDER BY origin DESC, merit DESC, rec_uid) AS rank, origin
FROM offers QUALIFY rank <= 30"""


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each recommendation with three shared fans and whether it is already followed or reciprocal."""
    archive = Archive(spark, folder)
    return enrichment.explain_recommendations(*archive.graph(), archive.since_ms)


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {sql.RANKING_CTES},
evidence AS (
    SELECT p.uid, rec_uid, overlap, list(fan ORDER BY last_active_ms DESC, fan)[1:3] AS recent_fans
    FROM paths p JOIN ranked USING (uid, rec_uid) JOIN active a ON a.uid = fan GROUP BY p.uid, rec_uid, overlap)
SELECT *, EXISTS (FROM graph_follows WHERE src = e.uid AND dst = e.rec_uid) AS already_followed,
       EXISTS (FROM ranked r WHERE r.uid = e.rec_uid AND r.rec_uid = e.uid) AS reciprocal
FROM evidence e"""


def co_follow_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules of the form "fans of A and B also follow C" for follow bundles."""
    archive = Archive(spark, folder)
    return rules.co_follow_rules(*archive.graph(), archive.since_ms)


CO_FOLLOW_RULES_SQL = f"""
WITH {sql.RANKING_CTES},
fans_of_two AS (
    SELECT src, a.dst AS uid_a, b.dst AS uid_b, count(*) OVER (PARTITION BY a.dst, b.dst) AS n_both
    FROM fan_edges a JOIN fan_edges b USING (src)
    WHERE a.dst < b.dst AND a.dst IN (SELECT uid FROM seeds) AND b.dst IN (SELECT uid FROM seeds) QUALIFY n_both >= 10)
SELECT uid_a, uid_b, dst AS rec_uid, count(*) AS support, support / n_both AS confidence,
       confidence / (n_fans / (SELECT count(*) FROM active)) AS lift
FROM fans_of_two JOIN fan_edges USING (src) JOIN audiences ON audiences.uid = dst
WHERE dst NOT IN (uid_a, uid_b) AND dst IN (SELECT uid FROM candidates)
GROUP BY uid_a, uid_b, dst, n_both, n_fans HAVING support >= 10"""


def random_walk_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank candidates using random walks on the streamer-fan graph, which can reach beyond two hops."""
    archive = Archive(spark, folder)
    return random_walk.random_walk_recommendations(*archive.graph(), archive.since_ms)
