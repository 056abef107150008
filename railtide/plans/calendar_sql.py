"""DuckDB reference queries for the calendar jobs."""

from railtide.plans.shared_sql import (
    IS_PEAK,
    EVENT_TIME,
    snap_to_zero,
    with_holidays,
    with_next_holiday,
    with_states,
)

_TIMED_COUNTS = "ridership WHERE date IS NOT NULL AND hour IS NOT NULL"

CALENDAR_PARTS = f"""
SELECT row_id, {EVENT_TIME} AS ts, (isodow(date) - 1)::INT AS day_of_week, year(date)::INT AS year,
       month(date)::INT AS month, day(date)::INT AS day_of_mon, quarter(date)::INT AS quarter,
       week(date)::INT AS week_of_yr
FROM {_TIMED_COUNTS}
"""

CYCLIC_ENCODING = f"""
SELECT row_id,
       {snap_to_zero("sin(2 * pi() * hour / 24)")} AS hour_sin,
       {snap_to_zero("cos(2 * pi() * hour / 24)")} AS hour_cos,
       {snap_to_zero("sin(2 * pi() * (isodow(date) - 1) / 7)")} AS dow_sin,
       {snap_to_zero("cos(2 * pi() * (isodow(date) - 1) / 7)")} AS dow_cos,
       {snap_to_zero("sin(2 * pi() * (month(date) - 1) / 12)")} AS month_sin,
       {snap_to_zero("cos(2 * pi() * (month(date) - 1) / 12)")} AS month_cos
FROM {_TIMED_COUNTS}
"""

PEAK_WEEKEND_FLAGS = f"""
SELECT row_id, {IS_PEAK} AS is_peak, if(isodow(date) > 5, hour, 0) AS hour_weekend
FROM {_TIMED_COUNTS}
"""

HOLIDAY_FLAGS = f"""
SELECT row_id, orig_holiday, dest_holiday, any_holiday, is_holiday
FROM {with_holidays(with_states("ridership"))}
"""

OBSERVED_HOLIDAYS = f"""
SELECT date, count(*) AS holiday_rows FROM {with_holidays(with_states("ridership"))}
WHERE is_holiday GROUP BY date
"""

NEXT_HOLIDAY_ASOF = f"""
SELECT row_id, next_hol, days_to_next_holiday, holiday_window
FROM {with_next_holiday("ridership", f"({OBSERVED_HOLIDAYS})")} WHERE date IS NOT NULL
"""

DAYS_TO_HOLIDAY = f"""
SELECT request_id, next_hol, days_to_next_holiday, holiday_window
FROM {with_next_holiday("trip_requests")} WHERE date IS NOT NULL
"""
