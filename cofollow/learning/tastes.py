"""Learning from who follows whom which streamers go together, and suggesting new ones to viewers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.learning.fitting import TrainingResult, save_report
from cofollow.operators.follows import exclude_self_and_followed
from cofollow.operators.offers import aggregate_candidate_scores
from cofollow.operators.overlap import CoFollows
from cofollow.operators.recommend import top_candidates
from cofollow.operators.roles import (
    select_active_fans,
    select_candidate_follows,
    filter_follows_by_fans,
    assign_streamer_roles,
)
from cofollow.recommenders.rescoring import FAN_WEIGHT
from cofollow.scaling.ordering import with_rank
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary, with_match_flag
from cofollow.storage.tables import write_versioned_table
from cofollow.storage.versions import VersionStore

N_RECOMMENDATIONS = 10
N_NEIGHBOURS = 20
# The places of the chart that nearly every viewer looks at, and that are therefore broadcast.
POPULARITY_HEAD_SIZE = 4096


def fit_item_knn(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    folder: str,
    neighbours: int = N_NEIGHBOURS,
) -> None:
    """Save a nearest-neighbour model: each seed's closest candidates, and all candidates by popularity.

    A neighbour's ``affinity`` is the share of the seed's fans who follow it too, in millionths. Fans weigh
    less the more seeds they follow, and one fan's weight is added to every audience to damp the tiny ones.
    """
    roles = assign_streamer_roles(users, since_ms)
    edges = materialize(
        follows.selectExpr("src AS fan", "dst AS uid").join(roles, "uid")
    )
    weights = edges.groupBy("fan").agg(F.expr(f"{FAN_WEIGHT} DIV count(*) AS weight"))
    co_follows = CoFollows.of(join_skewed_to_summary(edges, weights, "fan"))
    audiences = co_follows.edges.groupBy("uid", "is_candidate").agg(
        F.count("*").alias("n_fans"), F.sum("weight").alias("mass")
    )

    def save_neighbours(path: str) -> None:
        closest = top_candidates(
            co_follows.weighted_overlaps(0, neighbours), neighbours, by="score"
        )
        affinity = f"bigint(1e6 * score / (mass + {FAN_WEIGHT})) AS affinity"
        closest.join(audiences, "uid").selectExpr(
            "uid", "rec_uid", affinity
        ).write.parquet(path)

    def save_chart(path: str) -> None:
        candidates = roles.filter("is_candidate").join(
            audiences, ["uid", "is_candidate"], "left"
        )
        chart = with_rank(
            candidates, ["is_candidate"], [F.desc("n_fans"), "uid"], "place"
        )
        chart.selectExpr("place", "uid AS rec_uid").write.parquet(path)

    with VersionStore(users.sparkSession, f"{folder}/model").writing() as version:
        run_in_parallel(
            lambda: save_neighbours(f"{version.path}/neighbours"),
            lambda: save_chart(f"{version.path}/chart"),
        )


def load_item_knn(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The neighbours and the popularity chart of the newest saved model."""
    path = VersionStore(spark, f"{folder}/model").current().path
    neighbours = spark.read.schema(
        "uid string, rec_uid string, affinity bigint"
    ).parquet(f"{path}/neighbours")
    return neighbours, spark.read.schema("place bigint, rec_uid string").parquet(
        f"{path}/chart"
    )


def train_viewer_recommender(
    users: DataFrame,
    follows: DataFrame,
    events: DataFrame,
    since_ms: int,
    folder: str,
    k: int = N_RECOMMENDATIONS,
    neighbours: int = N_NEIGHBOURS,
) -> TrainingResult:
    """Suggest ``k`` new candidates to every active user who follows anyone.

    A candidate scores the summed affinities of the seeds followed. Where that leaves too few, the most
    popular follow, scoring minus their place. ``events`` only tell ``followed_later``, by which the
    report compares the model with popularity alone. ``neighbours`` is the size of the model: the number
    of closest candidates that it knows for each seed. The report states it beside the hits.
    """
    _, later = run_in_parallel(
        lambda: fit_item_knn(users, follows, since_ms, folder, neighbours),
        lambda: materialize(
            events.filter("is_follow")
            .selectExpr("src AS uid", "dst AS rec_uid")
            .distinct()
        ),
    )
    closest, chart = load_item_knn(users.sparkSession, folder)
    followed = filter_follows_by_fans(
        follows, select_active_fans(users, since_ms)
    ).selectExpr("src AS fan", "dst AS uid")
    edges = materialize(
        followed.join(assign_streamer_roles(users, since_ms), "uid", "left")
    )
    popular = materialize(_recommend_most_popular(edges, chart, k))

    best = aggregate_candidate_scores(
        edges.filter("is_seed"),
        closest,
        "affinity",
        neighbours,
        known=select_candidate_follows(edges),
        k=k,
    )
    by_taste = best.selectExpr("uid", "rec_uid", "score / 1e6 AS score", "rank")
    # Any taste outranks popularity, so the first k of each are enough, and one shuffle serves both next steps.
    offers = by_taste.unionByName(popular).repartition("uid").groupBy("uid", "rec_uid")
    ranked = top_candidates(offers.agg(F.max("score").alias("score")), k, by="score")
    suggested = with_match_flag(
        ranked.select("uid", "rank", "rec_uid", "score"), later, "followed_later"
    )
    predictions = write_versioned_table(suggested, f"{folder}/scores")

    hits = ("count(*) AS n_suggestions", "count_if(followed_later) AS n_hits")
    baseline = with_match_flag(popular, later, "followed_later").selectExpr(
        "'popularity' AS ranked_by", *hits
    )
    of_model = predictions.selectExpr(
        "'model' AS ranked_by", f"{neighbours:d} AS neighbours_per_seed", *hits
    )
    report = of_model.unionByName(baseline, allowMissingColumns=True)
    return TrainingResult(predictions, save_report(report, folder))


def _recommend_most_popular(edges: DataFrame, chart: DataFrame, k: int) -> DataFrame:
    # A viewer passes over themselves and the candidates they follow, which bounds how far down they look.
    depths = edges.groupBy(F.col("fan").alias("uid")).agg(
        (F.count_if("is_candidate") + k + 1).alias("depth")
    )
    offers = _get_popular_candidates_to_depth(depths, chart).selectExpr(
        "uid", "rec_uid", "double(-place) AS score"
    )
    return top_candidates(
        exclude_self_and_followed(offers, select_candidate_follows(edges)),
        k,
        by="score",
    )


def _get_popular_candidates_to_depth(depths: DataFrame, chart: DataFrame) -> DataFrame:
    """``place, uid, rec_uid`` of every place within each viewer's ``depth``. Only places past the head are shuffled."""
    head = depths.selectExpr(
        "uid", f"explode(sequence(1L, least(depth, {POPULARITY_HEAD_SIZE}))) AS place"
    )
    deep = depths.filter(f"depth > {POPULARITY_HEAD_SIZE}")
    tail = deep.selectExpr(
        "uid", f"explode(sequence({POPULARITY_HEAD_SIZE + 1}L, depth)) AS place"
    )
    return head.join(
        F.broadcast(chart.filter(f"place <= {POPULARITY_HEAD_SIZE}")), "place"
    ).union(tail.join(chart, "place"))
