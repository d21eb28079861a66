"""Build weather service requests from fetch orders, each a station code and a start timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, translate, when

# The only timestamp format that the service accepts: YYYY-MM-DDThh:mm:ssZ.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def format_request_timestamp(timestamp: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` column as the service expects."""
    # date_format would convert through the session time zone and shift times in a DST gap.
    return concat(translate(timestamp.cast("string"), " ", "T"), lit("Z"))


def parse_order_start() -> Column:
    """Parse ``start_datetime`` as a UTC ``timestamp_ntz``, returning null if it is malformed."""
    start_text = col("start_datetime")
    return when(start_text.rlike(_TIMESTAMP_PATTERN), start_text).try_cast(
        "timestamp_ntz"
    )


def build_requests(orders: DataFrame, base_url: str) -> DataFrame:
    """Add ``url`` and a one-day ``datetime_range`` to valid orders, and ``problem`` to invalid ones."""
    station_code = col("station_code")
    start_text = col("start_datetime")
    start = parse_order_start()
    end_text = format_request_timestamp(start + expr("INTERVAL 1 DAY"))
    error = when(station_code.isNull() | (station_code == ""), "no_station").when(
        start.isNull(), "bad_start"
    )
    return orders.withColumns(
        {
            "url": when(error.isNull(), concat(lit(base_url), station_code)),
            "datetime_range": when(
                error.isNull(), concat_ws("/", start_text, end_text)
            ),
            "problem": error,
        }
    )
