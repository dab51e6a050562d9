"""Helpers for running Python functions over Arrow batches on the executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cofollow.scaling.workers import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]


def to_valid_utf8(col_name: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def to_utf8_bytes(col_name: str = "text") -> Column:
    """Return the result of ``to_valid_utf8`` as a binary column."""
    return to_valid_utf8(col_name).cast("binary")


def apply_batch_udf(
    func: Callable[[list], Iterable], column: Column, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of column values and returns one result per value."""
    add_package_to_worker_path()
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batch: pa.Array) -> pa.Array:
        return pa.array(list(func(batch.to_pylist())), arrow_type)

    return F.arrow_udf(evaluate, spark_type)(column)


def apply_scalar_udf(
    func: Callable[[Any], Any], column: Column, result_type: str
) -> Column:
    """Apply a function to each value of the column."""
    return apply_batch_udf(lambda batch: map(func, batch), column, result_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition. It yields output batches as dictionaries of equal-length columns."""
    add_package_to_worker_path()
    schema = pa.schema(to_arrow_type(DataType.fromDDL(schema_ddl)))
    return df.mapInArrow(
        lambda batches: (pa.record_batch(data, schema) for data in func(batches)),
        schema_ddl,
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which has a scheme and is not percent-encoded."""
    scheme, _, path = uri.partition(":")
    authority = ""
    if path.startswith("//"):
        authority, _, path = path[2:].partition("/")
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{path.lstrip('/')}"
