"""Completeness checks, gap detection and backfill planning for ten-minute reading slots."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from stationflow.functions.instants import (
    DAY,
    SLOT,
    SLOTS_PER_DAY,
    elapsed,
    floor_timestamp,
    to_micros,
    add_duration,
    slot_start,
    utc_day,
)
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import bitset_mask, bit_or_if, bitset_word_index
from stationflow.schemas import MEASURES
from stationflow.sources.requests import format_request_timestamp, parse_order_start
from stationflow.spans import Span

# Daily slot coverage is a three-word bitset, which allows partial aggregation before a shuffle.
_SLOT_WORDS = ("slots_0", "slots_1", "slots_2")


def _covered_slots() -> list[Column]:
    slot = elapsed(floor_timestamp("observed_at", DAY), "observed_at", SLOT).cast("int")
    word_index = bitset_word_index(slot)
    mask = bitset_mask(slot)
    return [
        bit_or_if(mask, word_index == index).alias(name)
        for index, name in enumerate(_SLOT_WORDS)
    ]


def _count_missing_slots() -> Column:
    n_covered = reduce(add, [bit_count(name) for name in _SLOT_WORDS])
    return SLOTS_PER_DAY - zeroifnull(n_covered).cast("long")


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Compute daily completeness from each station's first day to its last, including empty days."""
    day = col("day")
    observed_at = col("observed_at")
    next_day = lead(day).over(Window.partitionBy("location_id").orderBy(day))

    def fill_empty_days(value: Column, default: int = 0) -> Column:
        return when(col("days_later") == 0, value).otherwise(default)

    return (
        readings.groupBy("location_id", utc_day(observed_at).alias("day"))
        .agg(
            count("*").alias("n_readings"),
            count_if(observed_at != slot_start(observed_at)).alias("n_off_grid"),
            count_if(MeasureLimits().are_plausible(*MEASURES)).alias("n_complete"),
            *_covered_slots(),
        )
        .withColumn("n_empty_after", zeroifnull(date_diff(next_day, day) - 1))
        .withColumn("days_later", explode(sequence(lit(0), "n_empty_after")))
        .select(
            "location_id",
            date_add(day, "days_later").alias("obs_day"),
            fill_empty_days(col("n_readings")).alias("n_readings"),
            fill_empty_days(col("n_off_grid")).alias("n_off_grid"),
            fill_empty_days(_count_missing_slots(), SLOTS_PER_DAY).alias(
                "missing_slots"
            ),
            fill_empty_days(col("n_complete")).alias("n_complete"),
        )
    )


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Return each station's runs of missing slots between two covered slots.

    Slots are packed into 64-bit words before the shuffle, and only the boundaries of covered
    runs are sorted.
    """
    slot = floor(unix_seconds("observed_at") / SLOT.total_seconds())
    next_slot = lead("slot").over(Window.partitionBy("location_id").orderBy("slot"))

    def slot_to_timestamp(slot_index: Column) -> Column:
        return timestamp_micros(slot_index * to_micros(SLOT))

    return (
        readings.groupBy("location_id", bitset_word_index(slot).alias("word"))
        .agg(bit_or(bitset_mask(slot)).alias("covered"))
        .withColumn("opens", expr("covered & ~shiftleft(covered, 1)"))
        .withColumn("closes", expr("covered & ~shiftrightunsigned(covered, 1)"))
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("bit_get(opens | closes, bit) = 1")
        .withColumn("slot", expr("64 * word + bit"))
        .withColumn("next_slot", next_slot)
        .filter("bit_get(closes, bit) = 1 AND next_slot > slot + 1")
        .select(
            "location_id",
            slot_to_timestamp(col("slot") + 1).alias("gap_start"),
            slot_to_timestamp(col("next_slot")).alias("gap_end"),
            expr("next_slot - slot - 1 AS n_slots"),
        )
    )


def backfill_requests(
    stations: DataFrame,
    readings: DataFrame,
    orders: DataFrame,
    first_day: date,
    end_day: date,
) -> DataFrame:
    """Return the station codes and days in ``[first_day, end_day)`` that have missing slots.

    The service is queried by code, so readings from all stations sharing a code are combined.
    """
    order_key = ["station_code", "start_datetime"]
    period = Span(
        datetime.combine(first_day, time.min), datetime.combine(end_day, time.min)
    )
    station_codes = stations.filter(col("station_code") != "").select(
        "location_id", "station_code"
    )
    coverage = (
        readings.filter(period.contains("observed_at"))
        .groupBy("location_id", utc_day("observed_at").alias("day"))
        .agg(*_covered_slots())
        .join(station_codes, "location_id")
        .groupBy("station_code", "day")
        .agg(*[bit_or(name).alias(name) for name in _SLOT_WORDS])
    )
    request_counts = orders.groupBy(*order_key).agg(
        count("*").alias("n_earlier_requests")
    )
    day_offsets = posexplode(array_repeat(lit(first_day), (end_day - first_day).days))
    return (
        station_codes.select("station_code")
        .distinct()
        .select("station_code", day_offsets.alias("days_later", "first_day"))
        .withColumn("day", date_add("first_day", "days_later"))
        .join(coverage, ["station_code", "day"], "left")
        .select(
            "station_code",
            format_request_timestamp(col("day").cast("timestamp_ntz")).alias(
                "start_datetime"
            ),
            _count_missing_slots().alias("missing_slots"),
        )
        .filter("missing_slots > 0")
        .join(request_counts, order_key, "left")
        .fillna({"n_earlier_requests": 0})
    )


def _valid_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a station code and a valid start, adding its timestamp as ``first_at``."""
    valid = orders.filter((col("station_code") != "") & parse_order_start().isNotNull())
    return valid.withColumn("first_at", col("start_datetime").try_cast("timestamp"))


def order_time_bounds(orders: DataFrame) -> DataFrame:
    """Return the first and last slot of each valid order as ``observed_at``."""
    bounds = array("first_at", add_duration("first_at", DAY - SLOT))
    return _valid_orders(orders).select(explode(bounds).alias("observed_at"))


def find_complete_orders(
    orders: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the ``request_id`` of orders whose station code has a reading in all 144 slots."""

    def to_slot_index(timestamp_col: str) -> Column:
        return (unix_micros(slot_start(timestamp_col)) / to_micros(SLOT)).cast("long")

    slot = to_slot_index("observed_at")
    first_slot = to_slot_index("first_at")
    last_slot = first_slot + SLOTS_PER_DAY - 1
    coverage = (
        readings.groupBy("location_id", bitset_word_index(slot).alias("word"))
        .agg(bit_or(bitset_mask(slot)).alias("covered"))
        .join(stations.select("location_id", "station_code"), "location_id")
        .groupBy("station_code", "word")
        .agg(bit_or("covered").alias("covered"))
    )
    word_start = 64 * col("word")
    requested_bits = (
        "shiftleft(shiftrightunsigned(covered, int(low)), int(63 - high + low))"
    )
    return (
        _valid_orders(orders)
        .withColumn(
            "word",
            explode(
                sequence(bitset_word_index(first_slot), bitset_word_index(last_slot))
            ),
        )
        .withColumn("low", greatest(first_slot - word_start, lit(0)))
        .withColumn("high", least(last_slot - word_start, lit(63)))
        .join(coverage, ["station_code", "word"])
        .groupBy("request_id")
        .agg(F.sum(bit_count(expr(requested_bits))).alias("n_slots"))
        .filter(col("n_slots") == SLOTS_PER_DAY)
        .select("request_id")
    )
