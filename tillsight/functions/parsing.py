"""Strict parsers for raw text. Each returns null unless the input exactly matches the expected format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)
_DIGITS_PATTERN = r"\A\d+\z"
_PRICE_PATTERN = r"\A\d{1,10}(\.\d{1,2})?\z"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_digits(text: Column, integer_type: str) -> Column:
    """Parse an unsigned integer that fits in ``integer_type``."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast(integer_type))


def parse_price(text: Column) -> Column:
    """Parse a price with up to ten integer digits and at most two decimal places."""
    return F.when(text.rlike(_PRICE_PATTERN), text.try_cast("decimal(12,2)"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    Unlike ``from_csv``, this needs no schema, so the number of fields can vary between rows.
    """
    terminated = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
