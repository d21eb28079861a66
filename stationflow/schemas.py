"""Measure column names and input table schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
INT = IntegerType()
TEXT = StringType()

# The weather service's names for the eight stored measures, in column order.
DIRECTION = "dd_10"
WIND = "ff_10m_10"
GUST = "fx_10m_10"
PRESSURE = "p_nap_msl_10"
GROUND_MINIMUM = "tn_10cm_past_6h_10"
TEMPERATURE = "t_dryb_10"
MIN_TEMPERATURE = "tn_dryb_10"
MAX_TEMPERATURE = "tx_dryb_10"
MEASURES = (
    DIRECTION,
    WIND,
    GUST,
    PRESSURE,
    GROUND_MINIMUM,
    TEMPERATURE,
    MIN_TEMPERATURE,
    MAX_TEMPERATURE,
)

POINT = ["x_coordinate", "y_coordinate"]
READING_KEY = ["location_id", "observed_at"]
STATION_HOUR = ["location_id", "hour_bucket"]
ARRIVAL_ORDER = ["batch_id", "pos"]


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


MEASURE_COLUMNS = dict.fromkeys(MEASURES, DOUBLE)

REQUESTS = schema(
    request_id=BIGINT, station_code=TEXT, start_datetime=TEXT, requested_at=INSTANT
)
RESPONSES = schema(
    response_id=BIGINT,
    request_id=BIGINT,
    station_code=TEXT,
    received_at=INSTANT,
    http_status=INT,
    redirect_id=BIGINT,
    body=TEXT,
)
LOCATIONS = schema(
    location_id=BIGINT,
    station_code=TEXT,
    station_name=TEXT,
    x_coordinate=DOUBLE,
    y_coordinate=DOUBLE,
)
READINGS = schema(
    observed_at=INSTANT, location_id=BIGINT, **MEASURE_COLUMNS, inserted_at=INSTANT
)
STAGED_READINGS = schema(
    batch_id=BIGINT,
    pos=INT,
    received_at=INSTANT,
    observed_at=INSTANT,
    location_id=BIGINT,
    **MEASURE_COLUMNS,
)
HOURLY = schema(hour_bucket=INSTANT, location_id=BIGINT, **MEASURE_COLUMNS)
REFRESH_CALLS = schema(
    call_id=BIGINT, called_at=INSTANT, window_start=INSTANT, window_end=INSTANT
)
MEASURE_LIMITS = schema(
    measure_name=TEXT, unit=TEXT, min_value=DOUBLE, max_value=DOUBLE, max_step=DOUBLE
)
TURBINES = schema(
    turbine_id=BIGINT,
    farm_id=BIGINT,
    location_id=BIGINT,
    x_coordinate=DOUBLE,
    y_coordinate=DOUBLE,
    hub_height_m=DOUBLE,
    rated_kw=DOUBLE,
)
TURBINE_OUTPUT = schema(
    turbine_id=BIGINT, measured_at=INSTANT, power_kw=DOUBLE, run_state=TEXT
)
METER_READINGS = schema(
    meter_id=BIGINT, location_id=BIGINT, period_start=INSTANT, usage_kwh=DOUBLE
)
FORECAST_MEASURES = (WIND, PRESSURE, TEMPERATURE)
WEATHER_FORECASTS = schema(
    location_id=BIGINT,
    issued_at=INSTANT,
    valid_at=INSTANT,
    **dict.fromkeys(FORECAST_MEASURES, DOUBLE),
)
