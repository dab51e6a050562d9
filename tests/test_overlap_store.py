"""Shuffle cost of maintaining overlaps and the recommendation lists derived from them."""

import random
from itertools import product

from cofollow import schemas
from cofollow.operators import overlap
from cofollow.plans.overlaps import OverlapStore
from cofollow.storage import tables
from cofollow.streaming.follow_graph import LiveRecommendationsJob
from tests.archives import make_df, messages, make_payload
from tests.compare import brute_force_lists, rows_of
from tests.costs import measured


def test_large_update_shuffles_each_path_and_stored_pair_once(
    spark, no_broadcast, monkeypatch, tmp_path
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 200_000)
    seeds = [f"s{n:03d}" for n in range(600)]
    before, after = set(seeds[:400]), set(seeds[200:])
    store = OverlapStore(
        str(tmp_path),
        make_df(spark, [(uid, 1, 4, 1) for uid in [*seeds, "bot"]], schemas.USERS),
        1,
    )
    payloads = [make_payload("bot", uid, follow=uid in after) for uid in before ^ after]
    events = make_df(spark, messages(payloads), schemas.MESSAGES)
    with measured(spark) as metrics:
        store.build(make_df(spark, product(["bot"], before), schemas.FOLLOWS))
        changed_overlaps = store.update(events, "week")
    pairs = [
        (a, b, int({a, b} <= before), int({a, b} <= after))
        for a, b in product(seeds, seeds)
        if a != b
    ]
    assert rows_of(changed_overlaps) == [pair for pair in pairs if pair[2] != pair[3]]
    assert store.update(events, "again").isEmpty()
    assert rows_of(store.overlaps.read()) == [
        (a, b, 1) for a, b, _, new_overlap in pairs if new_overlap
    ]
    n_old_paths = 400 * 400
    n_changed_paths = 3 * 400 * 400
    assert 0 < metrics.shuffled_rows < 1.1 * (2 * n_old_paths + n_changed_paths)


def test_live_recommendations_do_not_shuffle_bot_pairs_below_overlap_threshold(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(overlap, "FOLD_FROM_PATHS", 25)
    rng = random.Random(9)
    seeds = [f"s{n}" for n in range(1500)]
    bots = [f"bot{n}" for n in range(70)]
    follows = [(bot, uid) for bot in bots for uid in rng.sample(seeds, 140)]
    follows += [(fan, uid) for fan in seeds[:300] for uid in rng.sample(seeds[:100], 3)]
    users = make_df(spark, [(uid, 1, 4, 1) for uid in seeds + bots], schemas.USERS)
    job = LiveRecommendationsJob(
        str(tmp_path), users, make_df(spark, follows, schemas.FOLLOWS), 1
    )
    with measured(spark) as metrics:
        job.prepare()
    assert rows_of(job.result()) == brute_force_lists(seeds, seeds, follows, 2, 30)
    # About 10% of the bot paths connect accounts that share three bot followers, so those must be shuffled.
    assert 0 < metrics.shuffled_rows < len(bots) * 140 * 140 / 5
