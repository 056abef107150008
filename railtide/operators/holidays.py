"""Holiday features: origin and destination holiday flags, and days until the next holiday."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, collect_set, count, expr

from railtide.functions.calendar import days_until, holiday_window
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.network import join_endpoint_attributes, get_endpoint_columns
from railtide.operators.panel import ObservedDates
from railtide.sources.literals import single_row_df

HOLIDAY_FLAGS = ("orig_holiday", "dest_holiday", "any_holiday", "is_holiday")


def build_holiday_lookup(holidays: DataFrame) -> Lookup:
    """Build a lookup by holiday date, with a ``national`` flag and the observing ``states``."""
    holidays_by_date = holidays.groupBy("date").agg(
        bool_or(col("state").isNull()).alias("national"),
        collect_set("state").alias("states"),
    )
    return Lookup.of(holidays_by_date, "date")


def with_holiday_flags(df: DataFrame, holidays: Lookup) -> DataFrame:
    """Flag national holidays and state holidays in ``origin_state`` and ``destination_state``."""
    at_origin, at_destination = (
        expr(f"(national OR array_contains(states, {state_col})) IS TRUE")
        for state_col in get_endpoint_columns("state")
    )
    at_either = at_origin | at_destination
    flags = dict(
        zip(
            HOLIDAY_FLAGS,
            (at_origin, at_destination, at_either, at_either),
            strict=True,
        )
    )
    return join_lookups(df, holidays).withColumns(flags).drop("national", "states")


def find_observed_holidays(
    counts: DataFrame, station_states: Lookup, holidays: Lookup
) -> DataFrame:
    """Return the dates on which any count is flagged as a holiday, with their ``holiday_rows``."""
    candidates = join_lookups(counts, holidays.on("date"), how="left_semi")
    flagged_df = with_holiday_flags(
        join_endpoint_attributes(candidates, station_states), holidays
    )
    return (
        flagged_df.filter("is_holiday")
        .groupBy("date")
        .agg(count("*").alias("holiday_rows"))
    )


def with_next_holiday(df: DataFrame, holiday_dates: ObservedDates) -> DataFrame:
    """Add ``next_hol``, ``days_to_next_holiday`` and ``holiday_window`` to dated rows.

    The forward as-of join is implemented as an equi-join to a table that maps each day from the
    first holiday to the last to its next holiday. That date range bounds the table's size.
    """
    next_holiday_by_day = (
        single_row_df(df.sparkSession)
        .select(holiday_dates.as_array().alias("days"))
        .selectExpr("days", "posexplode(days) AS (place, day)")
        .selectExpr(
            "explode(sequence(coalesce(get(days, place - 1) + 1, day), day)) AS _day",
            "date_from_unix_date(day) AS next_hol",
        )
    )
    join_condition = expr(
        f"_day = greatest(unix_date(date), {min(holiday_dates.days, default=0)})"
    )
    return (
        df.join(broadcast(next_holiday_by_day), join_condition, "left")
        .drop("_day")
        .withColumn("days_to_next_holiday", days_until(col("next_hol")))
        .withColumn("holiday_window", holiday_window("days_to_next_holiday"))
    )
