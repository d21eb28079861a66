"""Parsing and validating the weather service's JSON documents.

A document describes one point. It has a time axis and, per parameter, an array of cells that is
matched to the timestamps by position. A response's ``fault`` is its first validation error,
checked in this order:

``http_error``       the status is null or at least 300
``not_json``         the body is not a JSON object
``missing_array``    the time axis or a measure's cells are missing or not an array
``length_mismatch``  a measure's array and the time axis differ in length
``bad_record``       a timestamp is invalid, or a measure's cell is not numeric
``bad_point``        x or y is not a finite number
``no_identifier``    the station identifier is missing

A response without errors is valid and counts towards ``n_flawless``. ``is_sound`` marks responses
that are structurally valid: no error other than ``bad_record`` or ``no_identifier`` applies, so
their valid cells can still be assigned a location and timestamp.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from stationflow.functions.cells import (
    cell_kind,
    cell_numbers,
    cell_string,
    parse_instant,
)
from stationflow.functions.instants import utc_day
from stationflow.functions.numbers import finite_or_null
from stationflow.schemas import MEASURES, POINT
from stationflow.session import apply_defaults

# The top-level key under which the service sends a station's code.
IDENTIFIER_KEY = "inspiregloss:Identifier"

_WRAPPER_KEY = f"frame_{secrets.token_hex(16)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
NUMERIC_CELLS_SCHEMA = "STRUCT<values: ARRAY<DOUBLE>>"
_DOMAIN_SCHEMA = f"STRUCT<axes: STRUCT<x: {NUMERIC_CELLS_SCHEMA}, y: {NUMERIC_CELLS_SCHEMA}, t: STRUCT<values: ARRAY<STRING>>>>"


def document_schema(ranges: str, domain: str = _DOMAIN_SCHEMA) -> str:
    """Build a document's DDL schema from its ``ranges`` and ``domain`` types."""
    return f"STRUCT<domain: {domain}, ranges: {ranges}, `{IDENTIFIER_KEY}`: VARIANT>"


def is_success() -> Column:
    """Return whether the HTTP status is below 300. A null status (timeout) counts as a failure."""
    return coalesce(col("http_status") < 300, lit(False))


def parse_body(schema: str) -> Column:
    """Parse a successful response's body, returning null unless all of it matches the schema.

    Spark stops parsing after the first JSON value, so the body is wrapped as the first element of
    a two-element array, followed by a sentinel. The wrapper key is random, so a body cannot close
    or spoof the wrapper.
    """
    prefix = f'{{"{_WRAPPER_KEY}":['
    suffix = f',{{"{_WRAPPER_KEY}":true}}]}}'
    element_schema = f"{schema.removesuffix('>')}, {_WRAPPER_KEY}: BOOLEAN>"
    wrapper_schema = f"{_WRAPPER_KEY} ARRAY<{element_schema}>, unparsed STRING"
    parsed = from_json(
        concat(lit(prefix), "body", lit(suffix)), wrapper_schema, _STRICT_JSON_OPTIONS
    )

    def is_fully_parsed(result: Column) -> Column:
        return get(result[_WRAPPER_KEY], 1)[_WRAPPER_KEY] & result["unparsed"].isNull()

    validated = get(F.filter(array(parsed), is_fully_parsed), 0)
    return when(is_success(), get(validated[_WRAPPER_KEY], 0))


def raw_document() -> Column:
    """Parse the body's top-level fields as variants, returning null unless it is a JSON object."""
    return parse_body(document_schema(ranges="VARIANT", domain="VARIANT"))


def axis_cells(raw: Column, axis: str, element_type: str = "variant") -> Column:
    return try_variant_get(
        raw["domain"], f"$.axes.{axis}.values", f"array<{element_type}>"
    )


def _measure_cells(raw: Column, measures: Sequence[str]) -> Column:
    ranges = raw["ranges"]
    cells = [
        try_variant_get(ranges, f"$['{m}'].values", "array<variant>") for m in measures
    ]
    return array(*cells).cast("array<array<variant>>")


def _evaluate_once(*columns: Column) -> Column:
    """Wrap the columns in a generator so Spark does not inline them into downstream filters."""
    return inline(array(struct(*columns)))


def _decode(responses: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each body's identifier, point, timestamps and one array of doubles per measure.

    Most bodies contain plain numbers and are parsed directly into doubles. The rest fall back to
    variant parsing and cell-by-cell conversion, which costs four times as much.
    """
    typed, raw = col("regular"), col("raw")
    matches_schema = typed.isNotNull()
    axes = typed["domain"]["axes"]
    ranges = typed["ranges"]

    def with_fallback(typed_value: Column, raw_value: Column) -> Column:
        return when(matches_schema, typed_value).otherwise(raw_value)

    point_axes = with_fallback(
        array(axes["x"]["values"], axes["y"]["values"]),
        transform(array(axis_cells(raw, "x"), axis_cells(raw, "y")), cell_numbers),
    )
    series = with_fallback(
        array(*[ranges[name]["values"] for name in measures]).cast(
            "array<array<double>>"
        ),
        transform(_measure_cells(raw, measures), cell_numbers),
    )
    time_strings = with_fallback(axes["t"]["values"], axis_cells(raw, "t", "string"))
    decoded = _evaluate_once(
        (matches_schema | raw.isNotNull()).alias("is_document"),
        cell_string(with_fallback(typed[IDENTIFIER_KEY], raw[IDENTIFIER_KEY])).alias(
            "identifier"
        ),
        transform(point_axes, lambda axis: finite_or_null(get(axis, 0))).alias("point"),
        transform(time_strings, parse_instant).alias("times"),
        series.alias("series"),
    )
    measure_fields = ", ".join(f"`{name}`: {NUMERIC_CELLS_SCHEMA}" for name in measures)
    return (
        responses.withColumn(
            "regular", parse_body(document_schema(f"STRUCT<{measure_fields}>"))
        )
        .withColumn("raw", when(~matches_schema, raw_document()))
        .select(*responses.columns, decoded)
    )


def parse_responses(
    responses: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse and validate every response without a shuffle.

    ``responses`` must have ``http_status`` and ``body``. Adds ``fault``, ``is_sound``,
    ``is_document``, ``identifier``, the coordinates, ``n_times``, the ``times`` array and one array
    per measure. Invalid timestamps and cells become null elements.
    """
    apply_defaults(responses.sparkSession)
    n_times = array_size("times")
    missing_array = isnull("times") | exists("series", isnull)
    length_mismatch = exists("series", lambda cells: array_size(cells) != n_times)
    bad_cell = exists("series", lambda cells: exists(cells, isnull))
    bad_point = exists("point", isnull)
    error_code = (
        when(~is_success(), "http_error")
        .when(~col("is_document"), "not_json")
        .when(missing_array, "missing_array")
        .when(length_mismatch, "length_mismatch")
        .when(exists("times", isnull) | bad_cell, "bad_record")
        .when(bad_point, "bad_point")
        .when(isnull("identifier"), "no_identifier")
    )
    return _decode(responses, measures).select(
        *responses.columns,
        error_code.alias("fault"),
        (~(missing_array | length_mismatch | bad_point)).alias("is_sound"),
        "is_document",
        "identifier",
        *[get("point", index).alias(name) for index, name in enumerate(POINT)],
        n_times.cast("long").alias("n_times"),
        "times",
        *[get("series", index).alias(name) for index, name in enumerate(measures)],
    )


def explode_observations(
    documents: DataFrame, keep: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Explode parsed documents into rows of the ``keep`` columns, ``pos``, timestamp and measures."""
    records = posexplode(arrays_zip("times", *measures)).alias("pos", "record")
    return (
        documents.select(*keep, records)
        .select(*keep, "pos", "record.*")
        .withColumnRenamed("times", "observed_at")
    )


def count_documents_per_day(documents: DataFrame) -> DataFrame:
    """Count parsed documents and their rows per UTC arrival day, in total and for valid documents."""
    is_valid = isnull("fault")
    return (
        documents.filter("is_document")
        .groupBy(utc_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("n_documents"),
            zeroifnull(F.sum("n_times")).alias("n_collected"),
            count_if(is_valid).alias("n_flawless"),
            F.sum(when(is_valid, col("n_times")).otherwise(0)).alias("n_loadable"),
        )
    )


def _names_where(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def find_invalid_arrays(
    documents: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return parsed documents with missing or wrong-length arrays, listing every affected array."""
    n_times = col("n_times")
    missing = {"t": isnull("times"), **{name: isnull(name) for name in measures}}
    wrong_length = {name: array_size(name) != n_times for name in measures}
    return documents.filter(
        col("fault").isin("missing_array", "length_mismatch")
    ).select(
        "response_id",
        "n_times",
        array_join(_names_where(missing), ",").alias("missing_arrays"),
        array_join(_names_where(wrong_length), ",").alias("wrong_lengths"),
    )


def find_invalid_records(
    documents: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return records with an invalid timestamp or cell from structurally valid documents.

    Each row has ``raw_time``, ``time_is_valid`` and ``bad_cells``, an array of structs with the
    measure name and the cell's kind, text and JSON. Only documents known to contain an invalid
    record are parsed again.
    """
    raw, times = col("raw"), col("times")

    def get_values_at(pos: Column) -> Column:
        return array(*[get(name, pos) for name in measures])

    def is_invalid(pos: Column) -> Column:
        return times[pos].isNull() | exists(get_values_at(pos), isnull)

    def describe_record(pos: Column) -> Column:
        def describe_invalid_cell(value: Column, index: Column) -> Column:
            cell = col("cells")[index][pos]
            description = struct(
                lit(list(measures))[index].alias("measure_name"),
                cell_kind(cell).alias("cell_kind"),
                cell_string(cell).alias("raw_text"),
                to_json(cell).alias("raw_json"),
            )
            return when(value.isNull(), description)

        return struct(
            pos.alias("pos"),
            cell_string(get("raw_times", pos)).alias("raw_time"),
            times[pos].isNotNull().alias("time_is_valid"),
            array_compact(transform(get_values_at(pos), describe_invalid_cell)).alias(
                "bad_cells"
            ),
        )

    invalid_positions = F.filter(transform(times, lambda _, pos: pos), is_invalid)
    raw_cells = _evaluate_once(
        axis_cells(raw, "t").alias("raw_times"),
        _measure_cells(raw, measures).alias("cells"),
    )
    return (
        documents.filter(col("is_sound") & (col("fault") == "bad_record"))
        .withColumn("raw", raw_document())
        .select("*", raw_cells)
        .select("response_id", inline(transform(invalid_positions, describe_record)))
    )


def bad_cells(invalid_records: DataFrame) -> DataFrame:
    """Explode the output of ``find_invalid_records`` into one row per invalid cell."""
    return invalid_records.select("response_id", "pos", inline("bad_cells"))


def invalid_times(invalid_records: DataFrame) -> DataFrame:
    """Filter the output of ``find_invalid_records`` to records with an invalid timestamp."""
    return invalid_records.filter(~col("time_is_valid")).select(
        "response_id", "pos", "raw_time"
    )


def failed_fields(invalid_records: DataFrame) -> DataFrame:
    """List the invalid fields of each record from ``find_invalid_records``, timestamp first."""
    time_field = _names_where({"timestamp": ~col("time_is_valid")})
    field_names = concat(time_field, "bad_cells.measure_name")
    return invalid_records.select(
        "response_id",
        "pos",
        "raw_time",
        array_join(field_names, ",").alias("failed_fields"),
        array_size(field_names).alias("n_failed"),
    )
