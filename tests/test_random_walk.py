"""Block partitioning and shuffle cost of the random walk recommender."""

import random

import numpy as np
import pytest

from cofollow import schemas
from cofollow.recommenders import random_walk
from cofollow.recommenders.chances import Chances
from tests.archives import make_df
from tests.compare import rows_of
from tests.costs import measured


def make_random_graph(spark, n_fans, n_seeds):
    rng = random.Random(3)
    seeds = [f"s{n}" for n in range(n_seeds)]
    follows = [
        (f"f{n}", uid) for n in range(n_fans) for uid in rng.sample(seeds, 3 + n % 5)
    ]
    follows += [("bot", uid) for uid in seeds]
    users = [(uid, 1, 4, 1) for uid in {uid for edge in follows for uid in edge}]
    return make_df(spark, users, schemas.USERS), make_df(
        spark, follows, schemas.FOLLOWS
    )


def test_probabilities_are_not_shuffled_per_edge(spark):
    users, follows = make_random_graph(spark, 3000, 700)
    with measured(spark) as metrics:
        assert (
            random_walk.random_walk_recommendations(users, follows, 1).count()
            == 700 * 30
        )
    assert 0 < metrics.shuffled_bytes < 2500 * follows.count()


def test_block_partitioning_and_high_degree_fan_handling_preserve_scores(
    spark, monkeypatch
):
    def compute_scores():
        ranked = random_walk.random_walk_recommendations(
            *make_random_graph(spark, 60, 40), 1, tolerance=0.25, k=5
        )
        return {(uid, rank): score for uid, _, score, rank in rows_of(ranked)}

    expected = compute_scores()
    monkeypatch.setattr(random_walk, "EDGES_PER_BLOCK", (100, 100))
    monkeypatch.setattr(random_walk, "EDGES_PER_SUM", 20)
    monkeypatch.setattr(random_walk, "MAX_FOLLOWS_IN_BLOCK", 6)
    assert len(expected) == 40 * 5 and compute_scores() == pytest.approx(
        expected, rel=1e-12
    )


def test_pruning_breaks_ties_by_lowest_candidate_id_and_keeps_scores_at_or_above_threshold():
    scores = [0.1, 0.1, 0.1 + 1e-15, 0.1, 0.2, 0.3, 0.4, 0.1, 0.05]
    probabilities = Chances(
        np.array([1, 1, 1, 1, 2, 2, 2, 2, 3]), np.arange(9), np.array(scores)
    )
    assert probabilities.worth_keeping(0.2, 2).rec_uid.tolist() == [0, 2, 4, 5, 6, 8]
