from collections import Counter

import pytest

import corpus_pipeline
from cofollow.llm.corpus import read_table
from cofollow.scaling.scratch import materialize
from tests.llm.rows import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TABLES,
    generate_text,
    write_corpus,
)

BENCHMARK_TEXT = generate_text("item", 25)
# Fake credential for testing.
SECRET = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
EDGE_CASE_ROW_COUNTS = Counter(row[:2] for row in EDGE_CASE_TABLES["documents"])


@pytest.fixture
def on_odd_rows(spark, odd_corpus):
    """Return a function that runs a stage on the edge-case documents and counts output rows by (doc_id, text)."""

    def run_stage(stage):
        rows = stage(
            spark, read_table(spark, odd_corpus, "documents"), odd_corpus
        ).collect()
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "theirs"
        }
        return Counter((row.doc_id, row.text) for row in rows)

    return run_stage


def test_quality_stage_filters_identical_texts_consistently(on_odd_rows):
    row_counts = on_odd_rows(corpus_pipeline.filter_quality)
    accepted = {text or "" for _, text in row_counts}
    assert generate_text(2, 50) in accepted and "$ $ $ $ $" not in accepted
    assert row_counts == {
        row: count
        for row, count in EDGE_CASE_ROW_COUNTS.items()
        if (row[1] or "") in accepted
    }


def test_dedup_stage_deduplicates_repeated_rows_and_blank_texts(on_odd_rows):
    row_counts = on_odd_rows(corpus_pipeline.deduplicate)
    assert Counter(doc_id for doc_id, _ in row_counts.elements()) == Counter(
        [0, 1, 4, 5, 6, 8, 20, None]
    )
    assert (
        row_counts <= EDGE_CASE_ROW_COUNTS
        and (None, generate_text(4, 30)) in row_counts
    )


def test_decontamination_stage_modifies_only_contaminated_rows(on_odd_rows):
    row_counts = on_odd_rows(corpus_pipeline.decontaminate)
    modified = sorted(
        (doc_id, len(text.replace(".", "").split()))
        for doc_id, text in (row_counts - EDGE_CASE_ROW_COUNTS).elements()
    )
    assert row_counts.total() == EDGE_CASE_ROW_COUNTS.total() and modified == [
        (6, 38),
        (7, 38),
        (20, 26),
        (20, 26),
    ]


def test_redaction_stage_modifies_only_rows_with_secrets(on_odd_rows):
    row_counts = on_odd_rows(corpus_pipeline.redact)
    assert (
        row_counts.total() == EDGE_CASE_ROW_COUNTS.total()
        and row_counts - EDGE_CASE_ROW_COUNTS == {(0, "password=[SECRET]"): 1}
    )


def test_mixing_stage_upsamples_small_null_source_and_drops_blank_texts(on_odd_rows):
    row_counts = on_odd_rows(corpus_pipeline.mix)
    assert row_counts[20, generate_text(3, 30)] == 6
    assert all(
        text.strip() and count <= 3 * EDGE_CASE_ROW_COUNTS[doc_id, text]
        for (doc_id, text), count in row_counts.items()
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 80 + doc_id) for doc_id in range(60)} | {
        60: generate_text(60, 30_000)
    }
    low_quality = {
        doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
        for doc_id in range(100, 115)
    }
    duplicates = {200: clean[1], 201: f"{clean[60]} and one more"}
    contaminated = {
        300: f"{generate_text(300, 90)} {BENCHMARK_TEXT}",
        301: BENCHMARK_TEXT,
    }
    texts = (
        clean
        | low_quality
        | duplicates
        | contaminated
        | {400: f"{generate_text(400, 200)} token: {SECRET}"}
    )
    rows = [
        (doc_id, text, None, ("books", "web", "web", None)[doc_id % 4], len(text))
        for doc_id, text in texts.items()
    ]
    edge_case_rows = [
        rows[0],
        (500, None, None, None, None),
        (501, "", "en", "web", 0),
        (None, generate_text(502, 90), "en", "web", 1),
    ]
    labels = [(doc_id, 1) for doc_id in range(40)] + [
        (doc_id, 0) for doc_id in range(100, 110)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows + edge_case_rows,
        labels=labels,
        benchmark=[(1, BENCHMARK_TEXT)],
    )

    docs = input_df = read_table(spark, corpus_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    accepted, deduplicated, decontaminated, redacted, mixed = (
        {row.doc_id: row.text for row in rows} for rows in results
    )

    assert texts.keys() - accepted.keys() == low_quality.keys()
    assert accepted.keys() - deduplicated.keys() - {501} == duplicates.keys() and len(
        results[1]
    ) == len(deduplicated)
    assert deduplicated.keys() - decontaminated.keys() == {301}
    assert [
        doc_id
        for doc_id, text in decontaminated.items()
        if text != deduplicated[doc_id]
    ] == [300] and BENCHMARK_TEXT not in decontaminated[300]
    assert redacted == decontaminated | {400: texts[400].replace(SECRET, "[SECRET]")}
    assert mixed.items() <= redacted.items()
    assert docs.columns == [*input_df.columns, "copy_"] and {
        row["copy"] for row in results[-1]
    } == {"theirs"}
    assert max(row["copy_"] for row in results[-1]) > 1


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
