"""Tests for parsing and validating individual documents. The malformed bodies are synthetic."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow import schemas
from stationflow.operators import documents
from stationflow.spans import utc
from tests.builders import (
    column,
    document,
    make_dataframe,
    collect_records,
    response,
    responses,
)

VALID_BODY = json.dumps(document())
VALIDATION_CASES = {
    "plain": (document(), 200, None, True),
    "empty series": (document([]), 200, None, True),
    "numeric strings": (
        document(dd_10=["3.5", True, "NaN"], x="5.18"),
        200,
        None,
        True,
    ),
    "odd extra parameter": (
        document(note="free text", longer=[1] * 9),
        200,
        None,
        True,
    ),
    "repeated key": (
        VALID_BODY.replace('"dd_10":', '"dd_10": 1, "dd_10":'),
        200,
        None,
        True,
    ),
    "not modified": (document(), 304, "http_error", False),
    "timed out": (document(), None, "http_error", False),
    "no body": (None, 200, "not_json", False),
    "cut off": (VALID_BODY[:-1], 200, "not_json", False),
    "trailing text": (VALID_BODY + " ok", 200, "not_json", False),
    "one more member": (VALID_BODY + ',"x":1', 200, "not_json", False),
    "closed early": (VALID_BODY + ',"complete":true} garbage', 200, "not_json", False),
    "document as a member": ('null,"document":' + VALID_BODY, 200, "not_json", False),
    "two documents": (f"{VALID_BODY},{VALID_BODY}", 200, "not_json", False),
    "array closed and reopened": (VALID_BODY + '],"x":[1', 200, "not_json", False),
    "empty body": ("", 200, "not_json", False),
    "array of documents": (f"[{VALID_BODY}]", 200, "not_json", False),
    "empty object": ("{}", 200, "missing_array", False),
    "cells are text": (document(dd_10="[1, 2, 3]"), 200, "missing_array", False),
    "short array": (document(dd_10=[1]), 200, "length_mismatch", False),
    "null cell": (document(dd_10=[1, None, 3]), 200, "bad_record", True),
    "bare clock time": (document([0, "12:30"]), 200, "bad_record", True),
    "bad cell and bad point": (
        document(dd_10=[1, "", 3], x=None),
        200,
        "bad_record",
        False,
    ),
    "infinite point": (document(y="inf"), 200, "bad_point", False),
    "numeric identifier": (document(code=1234), 200, "no_identifier", True),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        response(n, body, status)
        for n, (body, status, *_) in enumerate(VALIDATION_CASES.values())
    ]
    parsed = documents.parse_responses(make_dataframe(spark, schemas.RESPONSES, rows))
    return dict(zip(VALIDATION_CASES, collect_records(parsed, "response_id")))


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_reports_first_validation_error_and_structural_validity(judged, case):
    assert (judged[case]["fault"], judged[case]["is_sound"]) == VALIDATION_CASES[case][
        2:
    ]


def parse_observations(spark, body, **options):
    parsed = documents.parse_responses(responses(spark, body), **options)
    return documents.explode_observations(parsed, keep=[], **options)


def test_reports_all_invalid_arrays_in_column_order(spark):
    body = document(tx_dryb_10=[1], dd_10=[1] * 4, fx_10m_10=None)
    parsed = documents.parse_responses(responses(spark, body))
    (error_record,) = collect_records(documents.find_invalid_arrays(parsed))
    assert error_record["missing_arrays"] == "fx_10m_10"
    assert error_record["wrong_lengths"] == "dd_10,tx_dryb_10"


def test_timestamps_respect_offset_and_default_to_utc(spark):
    valid = [
        "2025-03-09 02:30:00",
        "2025-03-09T08:15:00+05:45",
        "2025-03-09T02:30:00.000Z",
    ]
    valid += ["2025-03-09T02:00:00-00:30", "2025-03-08T02:31:00.0-23:59"]
    invalid = ["2025", "2025-03-09T02:30:60Z", "2025-03-09T02:30:00+24:00"]
    actual = column(
        parse_observations(spark, document(valid + invalid)), "observed_at", "pos"
    )
    assert actual == [utc("2025-03-09T02:30")] * len(valid) + [None] * len(invalid)


def test_other_measures_can_be_selected(spark):
    body = document(dd_10="ignored", humidity=[80, "81.5", None])
    observations = parse_observations(spark, body, measures=["humidity"])
    assert column(observations, "humidity", "pos") == [80.0, 81.5, None]


def parse_float_or_none(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


CELLS = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False),
    st.floats().map(str),
    st.integers(-(10**25), 10**25),
    st.text("0123456789+-.eEdfxp, \t", max_size=5),
    st.sampled_from([None, True, False, "true", "-nan", "+Inf", "INFINITY", [1], {}]),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(CELLS, min_size=150, max_size=150))
def test_numeric_parsing_matches_python_float(spark, raw_values):
    actual = column(
        parse_observations(spark, document(range(len(raw_values)), dd_10=raw_values)),
        "dd_10",
        "pos",
    )
    for raw_value, value in zip(raw_values, actual, strict=True):
        expected = parse_float_or_none(raw_value)
        assert value == expected or (
            math.isnan(value) and math.isnan(expected)
        ), raw_value
