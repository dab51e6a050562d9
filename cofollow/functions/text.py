"""Helpers for cleaning and parsing raw strings. Malformed input yields null instead of raising an error."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII control characters 0x00-0x1F and the space character.
_TRIM_CHARS = "".join(map(chr, range(0x21)))

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def is_empty(text: Column) -> Column:
    """Return true for null or empty strings."""
    return text.isNull() | (text == "")


def fill_unknown(text: Column) -> Column:
    """Replace null or empty strings with ``unknown``."""
    return F.when(text != "", text).otherwise("unknown")


def parse_bigint(text: Column, max_digits: int = 18) -> Column:
    """Parse an optional minus sign followed by up to ``max_digits`` ASCII digits as a bigint."""
    return F.when(
        text.rlike(rf"\A-?[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint")
    )


def with_parsed_json(df: DataFrame, column: str, fields: Iterable[str]) -> DataFrame:
    """Add a ``json`` struct column with the given fields as strings, and a boolean ``is_object`` column.

    Parsing every field as a string makes ``42`` and ``"42"`` equivalent. The struct is produced by
    ``explode`` so that each line is parsed once; with a plain projection, the optimizer would inline
    ``from_json`` into downstream filters and reparse the line for every field they reference.
    """
    schema = ", ".join(f"`{name}` string" for name in (*fields, "_broken"))
    parsed = F.explode(F.array(F.from_json(column, schema, _STRICT_JSON_OPTIONS)))
    return df.withColumn("json", parsed).selectExpr(
        "*", "json IS NOT NULL AND json._broken IS NULL AS is_object"
    )
