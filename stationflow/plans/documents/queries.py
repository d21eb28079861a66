"""Queries on the responses. None of them needs a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from stationflow.operators import documents, parameters, stations
from stationflow.schemas import MEASURES, POINT
from stationflow.sources.inputs import InputTables


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_responses(InputTables(spark, data_dir).responses_to_parse())


def check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses whose HTTP status is 300 or above, or null after a timeout."""
    failed = InputTables(spark, data_dir).responses().filter(~documents.is_success())
    return failed.select("response_id", "station_code", "received_at", "http_status")


def count_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and rows collected per arrival day, and how many were loadable."""
    return documents.count_documents_per_day(_read_parsed_responses(spark, data_dir))


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct location in valid responses, with its first response and station code."""
    return stations.extract_stations(
        _read_parsed_responses(spark, data_dir).filter("is_sound")
    )


def attach_location_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join error-free observations to station ids by coordinates. New locations get a null id."""
    error_free = _read_parsed_responses(spark, data_dir).filter(isnull("fault"))
    with_location = stations.attach_location_id(
        error_free, InputTables(spark, data_dir).locations(), "left"
    )
    return documents.explode_observations(
        with_location, keep=["location_id", "response_id"]
    )


def check_array_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with missing or wrongly sized arrays, listing each invalid array."""
    return documents.find_invalid_arrays(_read_parsed_responses(spark, data_dir))


def explode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response into one typed row per position on its time axis."""
    valid_responses = _read_parsed_responses(spark, data_dir).filter("is_sound")
    observations = documents.explode_observations(
        valid_responses, keep=["response_id", *POINT]
    )
    return observations.select("response_id", "pos", *POINT, "observed_at", *MEASURES)


def bad_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measure value that cannot be parsed as a number."""
    invalid_records = documents.find_invalid_records(
        _read_parsed_responses(spark, data_dir)
    )
    return documents.bad_cells(invalid_records).drop("raw_json")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation that would fail a strict load, with all of its invalid fields."""
    return documents.failed_fields(
        documents.find_invalid_records(_read_parsed_responses(spark, data_dir))
    )


def extract_other_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters other than the eight measures, in long format."""
    return parameters.other_parameters(_read_parsed_responses(spark, data_dir))


def parameter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which parameters the service sent each day and how well formed they were."""
    return parameters.compute_parameter_drift(
        InputTables(spark, data_dir).responses_to_parse()
    )


def station_point_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of coordinate changes for each station code."""
    return stations.build_location_history(_read_parsed_responses(spark, data_dir))
