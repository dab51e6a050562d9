"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cofollow.queries.archive import TABLES


def run_sql(archive_dir: str, sql: str) -> pa.Table:
    """Run a query in an in-process DuckDB with a view for each archive table."""
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (False, 0) if value is None else (True, value) for value in row
        ],
    )


def fetch_sql_rows(archive_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its sorted rows."""
    return rows_of(run_sql(archive_dir, sql))


def assert_matches_sql(actual: pa.Table, archive_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the query result, within floating-point tolerance."""
    expected = run_sql(archive_dir, sql)
    assert _columns(actual) == _columns(expected)
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-15) if isinstance(value, float) else value
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _normalize_type_name(field.type)) for field in table.schema]


def _normalize_type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type_name(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def brute_force_lists(seeds, candidates, follows, min_overlap, k):
    """Compute the expected weekly ranking by intersecting the follower sets of every seed and candidate."""
    followers = defaultdict(set)
    for src, dst in follows:
        followers[dst].add(src)
    rows = []
    for seed in seeds:
        ranked = sorted(
            (-len(followers[seed] & followers[candidate]), candidate)
            for candidate in candidates
            if candidate != seed
        )
        rows += [
            (seed, candidate, -neg_overlap, rank)
            for rank, (neg_overlap, candidate) in enumerate(ranked[:k], 1)
            if -neg_overlap > min_overlap
        ]
    return sorted(rows)
