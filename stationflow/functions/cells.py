"""Parse the cells of a JSON document into numbers and timestamps.

Spark's casts are more permissive than the service's format, accepting ``2.5d`` as a number and
``12:30`` as a timestamp, so values are validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_variant_null,
    left,
    length,
    lit,
    right,
    schema_of_variant,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zip_with,
)

_NUMBER_PATTERN = (
    r"^\s*[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|(?i:nan|inf|infinity))\s*\z"
)
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-]([01]\d|2[0-3]):[0-5]\d"


def cell_text(cell: Column) -> Column:
    """Return a string cell's value, or any other cell as JSON text; null for a JSON null."""
    return cell.try_cast("string")


def cell_kind(cell: Column) -> Column:
    """Return the JSON type of a cell: null, string, boolean, array, object or number."""
    sql_type = schema_of_variant(cell)
    json_type = when(cell.isNull() | is_variant_null(cell), "null")
    for type_name in ("string", "boolean", "array", "object"):
        json_type = json_type.when(sql_type.startswith(type_name.upper()), type_name)
    return json_type.otherwise("number")


def cell_string(cell: Column) -> Column:
    """Return the value of a string cell, or null for any other type."""
    return when(schema_of_variant(cell) == "STRING", cell_text(cell))


def cell_number(cell: Column, text: Column | None = None) -> Column:
    """Cast a number, boolean or numeric string to double; return null for any other cell.

    Pass ``text`` to reuse an already computed ``cell_text``.
    """
    text = cell_text(cell) if text is None else text
    # A signed NaN is the only input that matches the pattern but fails the cast.
    value = coalesce(text.try_cast("double"), lit(float("nan")))
    is_boolean = schema_of_variant(cell) == "BOOLEAN"
    return when(text.rlike(_NUMBER_PATTERN), value).when(
        is_boolean, (text == "true").cast("double")
    )


def cell_numbers(cells: Column) -> Column:
    """Apply ``cell_number`` to each element of an array."""
    return zip_with(cells, transform(cells, cell_text), cell_number)


def parse_instant(text: Column) -> Column:
    """Parse a full ISO timestamp, or return null if invalid. Assume UTC if it has no offset."""

    def parse_as_utc(naive_text: Column) -> Column:
        return concat(naive_text, lit("Z")).try_cast("timestamp")

    # Apply the offset manually because Spark's cast rejects offsets beyond 18 hours.
    offset_minutes = right(text, lit(6)).cast("interval hour to minute").cast("long")
    local_micros = unix_micros(parse_as_utc(left(text, length(text) - 6)))
    utc_timestamp = timestamp_micros(local_micros - offset_minutes * 60_000_000)
    return (
        when(text.rlike(rf"{_TIMESTAMP_PATTERN}Z\z"), text.try_cast("timestamp"))
        .when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), parse_as_utc(text))
        .when(
            text.rlike(rf"{_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), utc_timestamp
        )
    )
