"""Calendar features derived from the ``date`` and ``hour`` columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    datediff,
    dayofmonth,
    expr,
    lit,
    month,
    quarter,
    sin,
    timestamp_add,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from railtide.defaults import PEAK_HOURS
from railtide.functions.numbers import snap_to_zero

_SATURDAY = 5

# Sentinel day count used when there is no upcoming holiday.
NO_HOLIDAY_AHEAD = 999


def is_clock_hour() -> Column:
    return col("hour").between(0, 23)


def hour_index(date_col: Column | str = "date") -> Column:
    """Return hours since the Unix epoch; hour 24 of one day equals hour 0 of the next."""
    return unix_date(date_col).cast("long") * 24 + col("hour")


def hour_timestamp() -> Column:
    """Combine ``date`` and ``hour`` into a timestamp with no time zone or daylight saving."""
    return timestamp_add("HOUR", "hour", col("date").cast("timestamp_ntz"))


def calendar_parts() -> dict[str, Column]:
    """Extract the weekday (Monday is 0), calendar year, month, day, quarter and ISO week."""
    return {
        "day_of_week": weekday("date"),
        "year": year("date"),
        "month": month("date"),
        "day_of_mon": dayofmonth("date"),
        "quarter": quarter("date"),
        "week_of_yr": weekofyear("date"),
    }


def cyclic_encoding() -> dict[str, Column]:
    """Encode hour, weekday and month as sine/cosine pairs, so 23:00 is adjacent to midnight."""
    cycles = {
        "hour": (col("hour"), 24),
        "dow": (weekday("date"), 7),
        "month": (month("date") - 1, 12),
    }
    encoded = {}
    for name, (value, period) in cycles.items():
        angle = value * math.tau / period
        encoded[f"{name}_sin"] = snap_to_zero(sin(angle))
        encoded[f"{name}_cos"] = snap_to_zero(cos(angle))
    return encoded


def is_peak(peak_hours: Sequence[int] = PEAK_HOURS) -> Column:
    """Return true during peak hours from Monday to Friday, including holidays."""
    return (weekday("date") < _SATURDAY) & col("hour").isin(*peak_hours)


def weekend_hour() -> Column:
    """Return the hour on Saturday and Sunday, otherwise 0."""
    return when(weekday("date") >= _SATURDAY, col("hour")).otherwise(0)


def days_until(holiday_date: Column) -> Column:
    return coalesce(datediff(holiday_date, "date"), lit(NO_HOLIDAY_AHEAD))


def holiday_window(days_col: str) -> Column:
    """Bin the days until a holiday: 2 on the day, 3 the day before, 4 within three days, else 5.

    Codes 0 and 1 are for days after a holiday; -1 is for values outside the bins.
    """
    # Upper edges of the right-closed bins with the codes -1, 0, 1, ...
    edges = (-999, -3, -1, 0, 1, 3, 999)
    cases = " ".join(
        f"WHEN {days_col} <= {edge} THEN {code}" for code, edge in enumerate(edges, -1)
    )
    return expr(f"CASE {cases} ELSE -1 END")
