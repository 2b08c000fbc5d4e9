"""Default parameters of the operators.

Values that give the published meaning of the KPIs are stated here once;
every operator takes them as parameters with these defaults.
"""

# Severity label -> weight of a road disruption; any other label, NULL
# included, weighs DEFAULT_SEVERITY_WEIGHT.  Matching is exact and
# case-sensitive.
SEVERITY_WEIGHTS = {
    "Severe": 3.0,
    "Serious": 2.0,
    "Moderate": 1.5,
    "Minor": 1.0,
    "Minimal": 0.5,
}
DEFAULT_SEVERITY_WEIGHT = 0.5

# Line statuses that do not count as delayed (exact, case-sensitive).
GOOD_LINE_STATUSES = ("Good Service", "Planned Closure")

# A bike station with this many bikes or fewer is in low supply.
LOW_SUPPLY_BIKES = 3

# GPS speed limit in km/h; a ping strictly faster raises an alert.
SPEED_LIMIT_KMH = 70.0

# Labels written into data_source for each feed's curated rows.
ROAD_SOURCE = "TfL_RoadDisruption"
LINE_SOURCE = "TfL_LineStatus"
BIKE_SOURCE = "TfL_BikePoint"

# Feed names as landed by the poller.
ROAD_FEED = "road"
LINE_FEED = "line"
BIKE_FEED = "bike"
FEEDS = (ROAD_FEED, LINE_FEED, BIKE_FEED)

# How many leading items make up a feed signature.
ROAD_SIGNATURE_ITEMS = 20
LINE_SIGNATURE_ITEMS = 50
