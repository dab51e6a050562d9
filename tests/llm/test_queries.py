import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from cofollow.llm import __main__ as command_line
from cofollow.llm import queries, statements
from cofollow.llm.corpus import read_table
from cofollow.llm.queries import QUERIES
from tests.llm.rows import EDGE_CASE_TABLES, TABLE_SCHEMAS, collect_by_id, write_corpus

INPUT_TABLE_BY_QUERY = {"html_extraction": "pages", "embedding_dedup": "embeddings"}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("name", QUERIES)
def test_returns_one_result_per_input_row(spark, odd_corpus, empty_corpus, name):
    rows = QUERIES[name](spark, odd_corpus).collect()
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in EDGE_CASE_TABLES[INPUT_TABLE_BY_QUERY.get(name, "documents")]
    )
    null_columns = {
        column
        for row in rows
        if row[0] is not None
        for column, value in row.asDict().items()
        if value is None
    }
    assert null_columns <= {"url", "source"}
    assert QUERIES[name](spark, empty_corpus).collect() == []


@pytest.mark.parametrize("folder", ["odd_corpus", "medium_archive"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.decontamination, statements.DECONTAMINATION_SQL),
        (queries.embedding_dedup, statements.EMBEDDING_DEDUP_SQL),
    ],
    ids=["decontamination", "embedding_dedup"],
)
def test_queries_match_reference_sql(spark, request, folder, query, sql):
    folder, conn = request.getfixturevalue(folder), duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        files = [
            path.removeprefix("file://")
            for path in read_table(spark, folder, table_name).inputFiles()
        ]
        conn.read_parquet(files).create_view(table_name)
    assert Counter(map(tuple, query(spark, folder).collect())) == Counter(
        conn.sql(sql).fetchall()
    )


def test_secret_findings_are_sorted_by_start_offset_and_hashed(spark, odd_corpus):
    results = collect_by_id(queries.secret_scan(spark, odd_corpus))
    expected_findings = "assign:0:25,hex:9:25"
    assert results[0][1:6] == (
        1,
        0,
        1,
        sha256(expected_findings.encode()).hexdigest(),
        expected_findings,
    )
    assert results[1][1:6] == (0, 0, 0, sha256(b"").hexdigest(), "")


def test_quality_classifier_is_accurate_on_held_out_labels(spark, medium_archive):
    labels_df = read_table(spark, medium_archive, "labels")
    scored_df = queries.quality_classifier(spark, medium_archive).join(
        labels_df, "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_language_id_is_accurate_on_held_out_documents(spark, medium_archive):
    predictions_df = queries.language_id(spark, medium_archive).join(
        read_table(spark, medium_archive, "documents"), "doc_id"
    )
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_cli_writes_query_result(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    monkeypatch.setattr(
        "sys.argv",
        ["", "license_scan", "--corpus", odd_corpus, "--output", f"{tmp_path}/result"],
    )
    command_line.main()
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        EDGE_CASE_TABLES["documents"]
    )
