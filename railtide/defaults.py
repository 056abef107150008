"""Data model keys and default job settings."""

from datetime import date

# An origin-destination (OD) pair is a directed trip, a series is a pair at one hour of the day,
# and a slot is a series on one date.
OD_PAIR_KEY = ("origin", "destination")
SERIES_KEY = (*OD_PAIR_KEY, "hour")
SLOT_KEY = (*SERIES_KEY, "date")

# Unique key of a count record. Row ids only need to be unique within a slot.
COUNT_KEY = (*SLOT_KEY, "row_id", "ridership")

# The last date of history available to forecasts, and the forecast horizon after it.
CUTOFF_DATE = date(2025, 5, 12)
HORIZON_DAYS = 14
WEEK_DAYS = 7

# Lookback windows for the history features.
ROLLING_DATES = 7
LAG_ROWS = 24

PEAK_HOURS = (7, 8, 9, 17, 18, 19)
TRANSPORT_MODES = ("bus", "ferry", "metro", "tram")
TRAIN_SPEED_KMH = 120.0
DENSITY_RADIUS_KM = 5.0
