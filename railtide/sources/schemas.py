"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RIDERSHIP = _struct(
    row_id=LongType(),
    origin=StringType(),
    destination=StringType(),
    date=DateType(),
    hour=IntegerType(),
    ridership=LongType(),
)

HISTORY = _struct(
    row_id=LongType(),
    origin=StringType(),
    destination=StringType(),
    date=TimestampNTZType(),
    hour=IntegerType(),
    ridership=LongType(),
)

FEED = _struct(
    record_id=LongType(),
    received_at=TimestampNTZType(),
    origin=StringType(),
    destination=StringType(),
    date=StringType(),
    hour=StringType(),
    ridership=StringType(),
)

TRIP_REQUESTS = _struct(
    request_id=LongType(),
    origin=StringType(),
    destination=StringType(),
    date=DateType(),
    hour=IntegerType(),
)

SERIES_REQUESTS = _struct(
    request_id=LongType(),
    origin=StringType(),
    destination=StringType(),
    end_date=DateType(),
    hour=IntegerType(),
)

STATIONS = _struct(
    stop_id=LongType(),
    stop_name=StringType(),
    stop_lat=DoubleType(),
    stop_lon=DoubleType(),
)

RAIL_LINES = _struct(
    line_order=LongType(),
    line_id=StringType(),
    stations=ArrayType(_struct(name=StringType(), state=StringType())),
)

CONNECTIONS = _struct(
    station=StringType(),
    interchange_type=StringType(),
    connections=ArrayType(StringType()),
)

CENTRAL_STATIONS = _struct(station=StringType())

HOLIDAYS = _struct(date=DateType(), state=StringType())

SCHEMAS_BY_TABLE = {
    "ridership": RIDERSHIP,
    "ridership_history": HISTORY,
    "ridership_feed": FEED,
    "trip_requests": TRIP_REQUESTS,
    "series_requests": SERIES_REQUESTS,
    "stations": STATIONS,
    "rail_lines": RAIL_LINES,
    "station_connections": CONNECTIONS,
    "central_stations": CENTRAL_STATIONS,
    "holidays": HOLIDAYS,
}
