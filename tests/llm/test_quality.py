import numpy as np
import pytest

from cofollow.llm.quality import _minimise_logistic_loss, fit_ranker, fit_quality_filter
from tests.llm.rows import (
    TABLE_SCHEMAS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:10] for _ in range(8)),
    lambda words: " ".join(words) + " " + " ".join(f"{word}###" for word in words * 3),
)


def is_high_quality(doc_id):
    return doc_id % 5 != 0


def make_document_text(doc_id):
    text = generate_text(doc_id, 30 + doc_id % 170)
    return (
        text
        if is_high_quality(doc_id)
        else TEXT_CORRUPTIONS[doc_id // 5 % 4](text.split())
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark, [make_document_text(doc_id) for doc_id in range(600)]
    ).cache()


@pytest.fixture(scope="module")
def labels(spark):
    """Label the first half of the documents (1 in 29 flipped) and add null, conflicting and unmatched labels."""
    rows = [
        (doc_id, int(is_high_quality(doc_id) != (doc_id % 29 == 1)))
        for doc_id in range(300)
    ]
    return spark.createDataFrame(
        [*rows, (None, 1), (301, None), (302, 0), (302, 1), (9999, 0)],
        TABLE_SCHEMAS["labels"],
    )


def test_newton_solver_recovers_true_weights_from_sampled_preferences():
    rng = np.random.default_rng(7)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = _minimise_logistic_loss(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs), 1.0
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_unlabelled_documents_correctly(docs, labels):
    quality_filter = fit_quality_filter(docs, labels)
    scores = collect_by_id(quality_filter.scores())
    assert all(
        0 < row.score < 1 and row.accepted == (row.score >= 0.3)
        for row in scores.values()
    )
    assert (
        sum(
            scores[doc_id].accepted == is_high_quality(doc_id)
            for doc_id in range(300, 600)
        )
        >= 297
    )
    assert collect_by_id(quality_filter.keep_accepted(docs)).keys() == {
        doc_id for doc_id, row in scores.items() if row.accepted
    }


def test_rejection_quantile_is_computed_over_all_documents(docs, labels):
    accepted_count = (
        fit_quality_filter(docs, labels, reject_share=0.1, max_pairs=200)
        .scores()
        .filter("accepted")
        .count()
    )
    assert 540 <= accepted_count <= 546


def test_ranks_documents_from_pairwise_preferences(spark):
    docs = make_documents_df(
        spark, [generate_text(doc_id, 100) + " $$$" * doc_id for doc_id in range(30)]
    )
    preferences_df = spark.createDataFrame(
        [(n, n + 5) for n in range(28)] + [(None, 1)], "winner int, loser int"
    )
    strengths = collect_by_id(
        docs.select("doc_id", fit_ranker(docs, preferences_df).strength())
    )
    assert strengths[0][1] > strengths[14][1] > strengths[29][1]


def test_accepts_all_documents_when_there_are_no_negative_labels(spark, docs):
    quality_filter = fit_quality_filter(
        docs, spark.createDataFrame([(1, 1), (2, 1)], TABLE_SCHEMAS["labels"])
    )
    assert quality_filter.keep_accepted(docs).count() == 600
