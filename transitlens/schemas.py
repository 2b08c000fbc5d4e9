"""Declared schemas for the input tables, the JSON bodies and the curated tables.

Nothing in the package infers a schema: inference costs an extra pass over
the data and makes column types depend on the data of the day.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- input tables

FEED_POLLS = _struct(("poll", LongType()), ("poll_time", TimestampNTZType()))

API_RESPONSES = _struct(
    ("response_id", LongType()),
    ("poll", LongType()),
    ("poll_time", TimestampNTZType()),
    ("feed", StringType()),
    ("attempt", IntegerType()),
    ("url", StringType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
    ("received_at", TimestampNTZType()),
)

GPS_PINGS = _struct(
    ("ping_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("speed_kmh", DoubleType()),
    ("vehicle_id", StringType()),
    ("location", StringType()),
    ("received_at", TimestampNTZType()),
)

TEXT_LINES = _struct(("line_no", LongType()), ("value", StringType()))

TABLES = {
    "feed_polls": FEED_POLLS,
    "api_responses": API_RESPONSES,
    "gps_pings": GPS_PINGS,
    "employee_lines": TEXT_LINES,
    "notice_lines": TEXT_LINES,
}

# ----------------------------------------------------------- JSON body schemas
# Only the keys the jobs read are declared, so the parser skips the rest.
# Text fields are strings: a non-string JSON value arrives as its JSON text.

ROAD_BODY = ArrayType(
    _struct(
        ("id", StringType()),
        ("category", StringType()),
        ("severity", StringType()),
        ("location", StringType()),
        ("comments", StringType()),
        ("lastModifiedTime", StringType()),
    )
)

# Where each disruption is; 'point' is text of the form '[longitude,latitude]'.
ROAD_PLACES = ArrayType(_struct(("id", StringType()), ("point", StringType())))

LINE_BODY = ArrayType(
    _struct(
        ("id", StringType()),
        ("name", StringType()),
        ("lineStatuses", ArrayType(_struct(("statusSeverityDescription", StringType())))),
    )
)

BIKE_BODY = ArrayType(
    _struct(
        ("id", StringType()),
        ("commonName", StringType()),
        ("lat", DoubleType()),
        ("lon", DoubleType()),
        ("additionalProperties", ArrayType(_struct(("key", StringType()), ("value", StringType())))),
    )
)

# Any array of objects, whatever their keys: used to test a body's shape.
ANY_OBJECT_ARRAY = ArrayType(StructType([]))

# Objects with whatever keys they have, values as JSON text, and a list of named properties.
ANY_FIELDS = ArrayType(MapType(StringType(), StringType()))
PROPERTY_LIST = ArrayType(_struct(("key", StringType()), ("value", StringType())))

# ------------------------------------------------------------- curated tables

ROAD_ROWS = _struct(
    ("poll", LongType()),
    ("pos", LongType()),
    ("disruption_id", StringType()),
    ("category", StringType()),
    ("severity", StringType()),
    ("location", StringType()),
    ("comments", StringType()),
    ("last_modified", TimestampNTZType()),
    ("timestamp", TimestampNTZType()),
    ("data_source", StringType()),
    ("endpoint_used", StringType()),
)

LINE_ROWS = _struct(
    ("poll", LongType()),
    ("pos", LongType()),
    ("line_id", StringType()),
    ("line_name", StringType()),
    ("status", StringType()),
    ("timestamp", TimestampNTZType()),
    ("data_source", StringType()),
)

BIKE_ROWS = _struct(
    ("poll", LongType()),
    ("pos", LongType()),
    ("bikepoint_id", StringType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("bikes_available", IntegerType()),
    ("empty_docks", IntegerType()),
    ("docks_total", IntegerType()),
    ("install_date", StringType()),
    ("locked", BooleanType()),
    ("temporary", BooleanType()),
    ("timestamp", TimestampNTZType()),
    ("data_source", StringType()),
)

# Polls with a usable road response; pos is always 0.
USABLE_POLLS = _struct(("poll", LongType()), ("pos", LongType()), ("poll_time", TimestampNTZType()))

SCORECARD = _struct(
    ("poll", LongType()),
    ("timestamp", TimestampNTZType()),
    ("road_disruption_count", LongType()),
    ("road_disruption_severity_index", DoubleType()),
    ("tube_lines_total", LongType()),
    ("tube_lines_delayed", LongType()),
    ("tube_delay_rate_pct", DoubleType()),
    ("bike_stations_total", LongType()),
    ("bike_stations_low_supply", LongType()),
    ("bike_stress_rate_pct", DoubleType()),
)

FEED_HEALTH = _struct(
    ("poll", LongType()),
    ("poll_time", TimestampNTZType()),
    ("traffic_rows", LongType()),
    ("line_rows", LongType()),
    ("traffic_signature", StringType()),
    ("line_signature", StringType()),
)

# Pings stored by day; those set aside carry the reason.
STORED_PINGS = StructType([*GPS_PINGS, *_struct(("reason", StringType()), ("part", StringType()), ("day", DateType()))])
