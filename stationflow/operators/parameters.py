"""Extraction and profiling of the parameters in a document's ``ranges``, without a fixed name list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    struct,
    transform_values,
    try_variant_get,
    when,
    zeroifnull,
)

from stationflow.functions.cells import cell_number, cell_numbers, cell_string
from stationflow.functions.instants import utc_day
from stationflow.operators.documents import (
    NUMERIC_CELLS_SCHEMA,
    axis_cells,
    parse_body,
    document_schema,
    raw_document,
)
from stationflow.schemas import MEASURES
from stationflow.scratch import materialize


def _extract_parameters(raw: Column) -> Column:
    return try_variant_get(raw["ranges"], "$", "map<string, variant>")


def _extract_cells(parameter: Column | str) -> Column:
    return try_variant_get(parameter, "$.values", "array<variant>")


def other_parameters(documents: DataFrame) -> DataFrame:
    """Extract the non-measure parameters of valid documents, one row per cell with a valid time.

    Loads discard these parameters. Only those with exactly one cell per timestamp are included.
    A cell populates ``number_value`` if it parses as a number, else ``text_value`` if it is a string.
    """
    cell = col("record.cells")
    number = col("number_value")
    parameters = explode(_extract_parameters(raw_document())).alias(
        "parameter_name", "parameter"
    )
    records = posexplode(arrays_zip("times", "cells")).alias("pos", "record")
    return (
        documents.filter("is_sound")
        .select("response_id", "times", parameters)
        .filter(~col("parameter_name").isin(*MEASURES))
        .withColumn("cells", _extract_cells("parameter"))
        .filter(array_size("cells") == array_size("times"))
        .select("response_id", "parameter_name", records)
        .withColumns(
            {"observed_at": col("record.times"), "number_value": cell_number(cell)}
        )
        .filter(isnotnull("observed_at"))
        .withColumn("text_value", when(number.isNull(), cell_string(cell)))
        .drop("record")
    )


def _parse_parameter_series(responses: DataFrame) -> DataFrame:
    """Parse each document into ``n_times`` and a map of parameter name to an array of doubles.

    Invalid cells become null. As in ``parse_responses``, only bodies that do not fit the numeric
    schema fall back to variant parsing.
    """
    typed, raw = col("regular"), col("raw")
    names = map_keys(typed["ranges"])
    matches_schema = typed["ranges"].isNotNull() & (array_distinct(names) == names)

    def build_record(times: Column, series: Column) -> Column:
        return array(struct(array_size(times).alias("n_times"), series.alias("series")))

    from_typed = build_record(
        col("regular.domain.axes.t.values"),
        transform_values(typed["ranges"], lambda _, parameter: parameter["values"]),
    )
    from_raw = build_record(
        axis_cells(raw, "t"),
        transform_values(
            _extract_parameters(raw),
            lambda _, parameter: cell_numbers(_extract_cells(parameter)),
        ),
    )
    parsed = when(matches_schema, from_typed).when(raw.isNotNull(), from_raw)
    return (
        responses.withColumn(
            "regular",
            parse_body(document_schema(f"MAP<STRING, {NUMERIC_CELLS_SCHEMA}>")),
        )
        .withColumn("raw", when(~matches_schema, raw_document()))
        .select("received_at", inline(parsed))
    )


def compute_parameter_drift(responses: DataFrame) -> DataFrame:
    """Compute presence and data quality counts per arrival day and parameter."""
    cells = col("cells")
    has_invalid_shape = cells.isNull() | (array_size(cells) != col("n_times"))
    n_invalid_cells = array_size(F.filter(cells, isnull))
    counts = materialize(
        _parse_parameter_series(responses)
        .select(
            utc_day("received_at").alias("received_day"),
            "n_times",
            posexplode_outer("series").alias("index", "parameter_name", "cells"),
        )
        .groupBy("received_day", "parameter_name")
        .agg(
            count("*").alias("n_documents"),
            # Each document has one first row, even without parameters, so these sum to the daily total.
            count_if(coalesce("index", lit(0)) == 0).alias("n_first"),
            count_if(has_invalid_shape).alias("n_misshapen"),
            zeroifnull(F.sum(array_size(cells))).alias("n_cells"),
            zeroifnull(F.sum(n_invalid_cells)).alias("n_bad_cells"),
        )
    )
    daily_totals = counts.groupBy("received_day").agg(
        F.sum("n_first").alias("n_that_day")
    )
    return (
        counts.filter(isnotnull("parameter_name"))
        .join(daily_totals, "received_day")
        .select(
            "received_day",
            "parameter_name",
            col("parameter_name").isin(*MEASURES).alias("is_measure"),
            "n_documents",
            (col("n_that_day") - col("n_documents")).alias("n_absent"),
            "n_misshapen",
            "n_cells",
            "n_bad_cells",
        )
    )
