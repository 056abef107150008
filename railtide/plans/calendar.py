"""Jobs that derive features from dates, hours and the holiday calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from railtide.defaults import PEAK_HOURS
from railtide.functions import calendar
from railtide.functions.text import any_null
from railtide.operators import holidays
from railtide.operators.lookup import Lookup
from railtide.operators.network import (
    join_endpoint_attributes,
    build_station_state_lookup,
)
from railtide.operators.panel import ObservedDates
from railtide.sources.tables import Tables

_NEXT_HOLIDAY_COLUMNS = ("next_hol", "days_to_next_holiday", "holiday_window")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each count's timestamp, weekday, year, month, day, quarter and ISO week."""
    parts = {"ts": calendar.hour_timestamp(), **calendar.calendar_parts()}
    return _derive_time_columns(spark, data_dir, parts)


def cyclic_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each count's hour, weekday and month as sine and cosine features."""
    return _derive_time_columns(spark, data_dir, calendar.cyclic_encoding())


def peak_weekend_flags(
    spark: SparkSession, data_dir: str, *, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Flag weekday peak hours and derive the hour-weekend interaction feature."""
    flags = {
        "is_peak": calendar.is_peak(peak_hours),
        "hour_weekend": calendar.weekend_hour(),
    }
    return _derive_time_columns(spark, data_dir, flags)


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counts on a national holiday or a holiday in the origin or destination state."""
    tables = Tables(spark, data_dir)
    rows = join_endpoint_attributes(
        tables.ridership, build_station_state_lookup(tables.lines)
    )
    flagged = holidays.with_holiday_flags(rows, _load_holiday_lookup(tables))
    return flagged.select("row_id", *holidays.HOLIDAY_FLAGS)


def observed_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holidays that occur in the ridership data."""
    return _load_observed_holidays(Tables(spark, data_dir))


def next_holiday_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each count's next holiday seen in the data, the days until it and the window code."""
    tables = Tables(spark, data_dir)
    valid_counts = tables.ridership.filter(~any_null("date"))
    holiday_dates = ObservedDates.of(_load_observed_holidays(tables))
    return holidays.with_next_holiday(valid_counts, holiday_dates).select(
        "row_id", *_NEXT_HOLIDAY_COLUMNS
    )


def days_to_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each trip request to the next holiday in the full calendar."""
    tables = Tables(spark, data_dir)
    valid_requests = tables.trip_requests.filter(~any_null("date"))
    holiday_dates = ObservedDates.of(tables.holidays)
    return holidays.with_next_holiday(valid_requests, holiday_dates).select(
        "request_id", *_NEXT_HOLIDAY_COLUMNS
    )


def _derive_time_columns(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    valid_counts = Tables(spark, data_dir).ridership.filter(~any_null("date", "hour"))
    return valid_counts.withColumns(columns).select("row_id", *columns)


def _load_holiday_lookup(tables: Tables) -> Lookup:
    return holidays.build_holiday_lookup(tables.holidays)


def _load_observed_holidays(tables: Tables) -> DataFrame:
    return holidays.find_observed_holidays(
        tables.ridership,
        build_station_state_lookup(tables.lines),
        _load_holiday_lookup(tables),
    )
