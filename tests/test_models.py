"""Evaluate the models on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.analytics.activity import add_activity_date
from cofollow.functions.calendar import start_of_day_s
from cofollow.learning import broadcasts, embeddings, follows, inactivity, tastes
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from tests.archives import SINCE_MS, make_df
from tests.compare import rows_of, fetch_sql_rows

LOG_CUTOFF = date(2024, 1, 24)
UNFOLLOW_CUTOFF = date(2024, 1, 28)
RERANKING_CUTOFF = date(2024, 1, 29)


@pytest.fixture
def archive(spark, medium_archive):
    return Archive(spark, medium_archive)


def check_scores(result, expected, min_auc):
    """Check the scored rows and their labels, and that the reported AUC matches the recomputed value."""
    rows = rows_of(result.predictions.drop("list_position"))
    assert [row[:-1] for row in rows] == expected
    labels = np.array([row[-2] for row in rows])
    scores = pd.Series([row[-1] for row in rows])
    auc = (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert scores.between(0, 1).all() and auc >= min_auc
    report = {row[0]: row[-1] for row in rows_of(result.report)}
    assert report["model"] == pytest.approx(auc, abs=0.002)
    return report


def collect_probabilities(result, *keys):
    return [row[-1] for row in rows_of(result.predictions.select(*keys, "probability"))]


def test_inactivity(archive, medium_archive, tmp_path):
    activity = archive.activity()
    result = inactivity.train_inactivity_model(activity, LOG_CUTOFF, str(tmp_path))
    query = f"""
    WITH {sql.ACTIVITY_CTES}
    SELECT uid, NOT bool_or(active_day BETWEEN '2024-01-24' AND '2024-01-30') FROM activity
    GROUP BY uid HAVING bool_or(active_day BETWEEN '2024-01-10' AND '2024-01-23')"""
    expected = fetch_sql_rows(medium_archive, query)
    check_scores(result, expected, 0.66)
    assert np.mean(collect_probabilities(result)) == pytest.approx(
        np.mean([is_inactive for _, is_inactive in expected]), abs=0.1
    )

    pre_cutoff_result = inactivity.train_inactivity_model(
        add_activity_date(activity).where(F.col("day") < LOG_CUTOFF),
        LOG_CUTOFF,
        str(tmp_path),
    )
    assert collect_probabilities(pre_cutoff_result, "uid") == pytest.approx(
        collect_probabilities(result, "uid")
    )


def test_unfollow_risk(archive, medium_archive, tmp_path):
    cutoff_s = start_of_day_s(UNFOLLOW_CUTOFF)
    graph = archive.graph()
    events = archive.events()
    ratings = archive.ratings()
    activity = archive.activity()
    result = follows.train_unfollow_model(
        *graph, events, ratings, activity, cutoff_s, str(tmp_path)
    )
    query = f"""
    WITH {sql.EVENTS_CTES},
    undone AS (SELECT src, dst, min(event_s) AS first_s FROM timed_events WHERE NOT is_follow GROUP BY ALL)
    SELECT src, dst, first_s IS NOT NULL FROM graph_follows LEFT JOIN undone USING (src, dst)
    WHERE first_s IS NULL OR first_s >= {cutoff_s}"""
    check_scores(result, fetch_sql_rows(medium_archive, query), 0.68)

    pre_cutoff_inputs = (
        events.where(F.col("event_s") < cutoff_s),
        ratings.where(F.col("rated_s") < cutoff_s),
        add_activity_date(activity).where(F.col("day") < UNFOLLOW_CUTOFF),
    )
    pre_cutoff_result = follows.train_unfollow_model(
        *graph, *pre_cutoff_inputs, cutoff_s, str(tmp_path)
    )
    assert collect_probabilities(pre_cutoff_result, "src", "dst") == pytest.approx(
        collect_probabilities(result, "src", "dst")
    )


def test_list_reranking(archive, medium_archive, tmp_path):
    cutoff_s = start_of_day_s(RERANKING_CUTOFF)
    inputs = *archive.graph(), archive.events(), archive.ratings()
    result = follows.train_reranking_model(
        *inputs, archive.table("served_lists"), cutoff_s, str(tmp_path)
    )
    query = f"""
    WITH {sql.EVENTS_CTES}, {sql.SERVED_LISTS_CTES}
    SELECT f.src, f.dst, rec_uid, coalesce(later.followed_s - f.followed_s BETWEEN 1 AND 3600, false)
    FROM first_follows f JOIN served_items ON owner = f.dst
    LEFT JOIN first_follows later ON later.src = f.src AND later.dst = rec_uid WHERE f.followed_s >= {cutoff_s}"""
    report = check_scores(result, fetch_sql_rows(medium_archive, query), 0.68)
    assert report["model"] > report["list_position"]


def test_broadcast_grade(archive, medium_archive, tmp_path):
    cutoff_s = start_of_day_s(LOG_CUTOFF)
    result = broadcasts.train_broadcast_grade_model(
        archive.ratings(details=True), cutoff_s, str(tmp_path)
    )
    query = f"""
    WITH {sql.RATINGS_CTES}
    SELECT video_id, uid, rated_s, IF(rating IN ('S', 'A', 'B', 'C', 'D'), rating, NULL) AS grade FROM ratings
    WHERE grade IS NULL OR rated_s >= {cutoff_s}"""
    rows = rows_of(result.predictions)
    assert [row[:-1] for row in rows] == fetch_sql_rows(medium_archive, query)
    assert {row[-1] for row in rows} <= set("SABCD")
    graded = [row[-2:] for row in rows if row[-2]]
    majority_class_count = max(Counter(grade for grade, _ in graded).values())
    assert sum(
        grade == predicted for grade, predicted in graded
    ) - majority_class_count >= 0.08 * len(graded)
    assert {row[:2]: row[2] for row in rows_of(result.report)} == Counter(
        row[-2:] for row in rows
    )


def test_streamer_segments(archive, medium_archive, tmp_path):
    ratings = archive.ratings(details=True)
    rows = rows_of(broadcasts.train_streamer_segments(ratings, str(tmp_path)))
    mean_exprs = ", ".join(
        f"avg(greatest({name}, 0))"
        for name in ("length", "watchnumuv", "gold", "follower")
    )
    profiles = fetch_sql_rows(
        medium_archive,
        f"WITH {sql.RATINGS_CTES} SELECT uid, count(*), {mean_exprs} FROM ratings GROUP BY uid",
    )
    assert [row[:2] for row in rows] == [profile[:2] for profile in profiles]

    features, segments = np.log1p([profile[1:] for profile in profiles]), np.array(
        [row[2] for row in rows]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(8)]
    )
    assert (
        np.mean(((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments)
        >= 0.95
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()

    uid, n_ratings, segment = rows[0]
    cloned_profile = broadcasts.build_streamer_profiles(
        ratings.where(F.col("uid") == uid).withColumn("uid", F.lit("new"))
    )
    assert rows_of(broadcasts.assign_segments(cloned_profile, str(tmp_path))) == [
        ("new", n_ratings, segment)
    ]


@pytest.mark.parametrize("tables", ["medium_archive", "odd_archive"])
def test_viewer_recommendations(request, spark, tmp_path, tables):
    archive_dir = request.getfixturevalue(tables)
    archive = Archive(spark, archive_dir)
    result = tastes.train_viewer_recommender(
        *archive.graph(), archive.events(), SINCE_MS, str(tmp_path)
    )
    edges = set(fetch_sql_rows(archive_dir, "FROM graph_follows"))
    future_follows = set(
        fetch_sql_rows(
            archive_dir,
            f"WITH {sql.EVENTS_CTES} SELECT src, dst FROM follow_events WHERE is_follow",
        )
    )
    n_fans = Counter(dst for _, dst in edges)
    candidates = [
        uid
        for (uid,) in fetch_sql_rows(
            archive_dir, f"WITH {sql.RANKING_CTES} SELECT uid FROM candidates"
        )
    ]
    popularity_ranking = sorted(candidates, key=lambda uid: -n_fans[uid])
    viewers = [
        uid
        for (uid,) in fetch_sql_rows(
            archive_dir, f"WITH {sql.RANKING_CTES} SELECT DISTINCT src FROM fan_edges"
        )
    ]
    eligible = {
        uid: [
            rec_uid
            for rec_uid in popularity_ranking
            if rec_uid != uid and (uid, rec_uid) not in edges
        ]
        for uid in viewers
    }

    lists = defaultdict(list)
    for uid, rank, rec_uid, score, followed_later in rows_of(result.predictions):
        lists[uid].append((-score, rec_uid))
        assert (
            rank == len(lists[uid]) and rec_uid in eligible[uid] and np.isfinite(score)
        )
        assert followed_later == ((uid, rec_uid) in future_follows)
    assert all(
        lists[uid] == sorted(set(lists[uid]))
        and len(lists[uid]) == len(eligible[uid][:10])
        for uid in viewers
    )

    hits = {row[0]: row[-1] for row in rows_of(result.report)}
    assert hits["popularity"] == sum(
        (uid, rec_uid) in future_follows
        for uid in viewers
        for rec_uid in eligible[uid][:10]
    )
    assert hits["model"] == sum(
        (uid, rec_uid) in future_follows for uid in viewers for _, rec_uid in lists[uid]
    )
    assert tables == "odd_archive" or hits["model"] > hits["popularity"]


def test_embeddings_cluster_streamers_by_audience_interest(spark, tmp_path):
    rng = random.Random(2)
    streamers = [
        f"{interest}{n}" for interest in "abcdefghijklmnopqrst" for n in range(10)
    ]
    edges = {("bot", uid) for uid in streamers}
    for fan in range(2000):
        interest = rng.choice(streamers)[0]
        followed_uids = [
            *(f"{interest}{n}" for n in rng.sample(range(10), 4)),
            rng.choice(streamers),
            "star",
        ]
        edges |= {(f"fan{fan}", uid) for uid in followed_uids}
    users = make_df(
        spark,
        [(uid, None, 4, None) for uid in [*streamers, "star", "no fans"]],
        schemas.USERS,
    )

    result = embeddings.train_streamer_embeddings(
        users, make_df(spark, edges, schemas.FOLLOWS), str(tmp_path)
    )
    vectors = {uid: vector for uid, _, vector in rows_of(result)}
    assert vectors["no fans"] == [0] * 16
    matrix = np.array([vectors[uid] for uid in streamers])
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    nearest_indices = (matrix @ matrix.T - 2 * np.eye(len(streamers))).argmax(1)
    assert (
        np.mean(
            [
                uid[0] == streamers[index][0]
                for uid, index in zip(streamers, nearest_indices, strict=True)
            ]
        )
        >= 0.95
    )
