"""Run every query on generated, edge-case and empty tables, comparing with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cofollow.queries.archive import RUN_DATE_VARIABLE
from cofollow.queries.catalog import QUERIES, get_query_sql
from tests.archives import SINCE_MS, write_archive
from tests.compare import assert_matches_sql, rows_of

CASES = [
    (archive, name) for archive in ("odd_archive", "empty_archive") for name in QUERIES
]
CASES += [("medium_archive", name) for name in QUERIES if get_query_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(name, archive_dir):
        return QUERIES[name](spark, archive_dir).toArrow()

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (archive, name): pool.submit(
                run_query, name, request.getfixturevalue(archive)
            )
            for archive, name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(request, results, case):
    archive, name = case
    result = results[case].result()
    if archive != "empty_archive":
        assert result.num_rows > 0
    if get_query_sql(name):
        assert_matches_sql(
            result, request.getfixturevalue(archive), get_query_sql(name)
        )


def test_run_date_is_read_from_archive(spark, tmp_path):
    week_ms = 7 * 86_400_000
    users = [
        ("last week", SINCE_MS + week_ms - 1, 4, None),
        ("this week", SINCE_MS + week_ms, 4, None),
    ]
    (tmp_path / "RUN_DATE").write_text("2024-02-04\n")
    assert rows_of(
        QUERIES["select_seeds"](spark, write_archive(tmp_path, {"graph_users": users}))
    ) == [("this week",)]


def test_archive_without_run_date_raises(spark, empty_archive, monkeypatch):
    monkeypatch.delenv(RUN_DATE_VARIABLE)
    with pytest.raises(ValueError, match="no RUN_DATE file"):
        QUERIES["select_seeds"](spark, empty_archive)
