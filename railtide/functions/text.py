"""Categorical labels and parsers for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    trim,
    when,
)

# An ISO date with an optional time suffix, which is ignored. Year 0000 is invalid.
_ISO_DATE_PATTERN = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|\z)"
_COUNT_PATTERN = r"^[0-9]{1,9}\z"


def pair_key() -> Column:
    """Concatenate origin and destination with an underscore; null if either is null."""
    return concat("origin", lit("_"), "destination")


def line_peak_combo(is_peak: Column) -> Column:
    """Build a feature cross of the ``line`` column and the peak flag, such as ``R2_True``."""
    return concat("line", when(is_peak, "_True").otherwise("_False"))


def parse_date(col_name: str) -> Column:
    """Trim spaces and parse a YYYY-MM-DD date; null if invalid."""
    return nullif(
        regexp_extract(trim(col_name), _ISO_DATE_PATTERN, 1), lit("")
    ).try_cast("date")


def parse_count(col_name: str) -> Column:
    """Trim spaces and parse an integer of one to nine ASCII digits; null if invalid."""
    trimmed = trim(col_name)
    return when(trimmed.rlike(_COUNT_PATTERN), trimmed.try_cast("long"))


def parse_hour(col_name: str) -> Column:
    """Parse an hour with ``parse_count``; null if invalid or above 23."""
    hour = parse_count(col_name)
    return when(hour <= 23, hour.cast("int"))


def first_failure_reason(**checks: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return coalesce(*(when(failed, reason) for reason, failed in checks.items()))


def any_null(*col_names: str) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in col_names))
