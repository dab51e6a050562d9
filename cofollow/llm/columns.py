"""Helpers for adding temporary columns without colliding with the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Replace ``text`` where ``edited_text`` is not null, and update ``n_chars`` if that column exists."""
    temp_col = get_unique_column_name(docs, "edited")
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(temp_col, edited_text).withColumns(updates).drop(temp_col)
