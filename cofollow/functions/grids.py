"""Small spine DataFrames built from report parameters, so reports include rows for keys with no data."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from rows of literal values."""
    structs = (
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(columns, row, strict=True)
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_date_spine(
    spark: SparkSession, column: str, first_day: date, last_day: date
) -> DataFrame:
    """Create a DataFrame with one row per date from ``first_day`` to ``last_day``, inclusive."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias(column)
    )
