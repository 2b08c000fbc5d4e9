"""Every report of the package as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the landed tables as Parquet
(``feed_polls``, ``api_responses``, ``gps_pings``, ``employee_lines``,
``notice_lines``).  Each function reads what it needs with declared
schemas and returns a lazy DataFrame; jobs that must write (curated
tables, CSV snapshots, text folders, state tables) write into a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import bikes, city_map, feeds, fleet, gps, health, history, kpis, responses, text, works
from transitlens.plans import dashboard, fleet_reach, gps_jobs, ops_refresh, ping_tables, state_tables, text_jobs, upkeep
from transitlens.plans.workspace import ensure_checkpoint_root, job_dir
from transitlens.schemas import ROAD_ROWS
from transitlens.sources import tables
from transitlens.sources.csv_io import read_csv_snapshots, write_csv_snapshots


# ------------------------------------------------------------------ feeds

def _responses(spark, d):
    return tables.read_responses(spark, d)


def _polls(spark, d):
    return tables.read_polls(spark, d)


def _road(spark, d):
    return feeds.road_disruptions_from_json(_responses(spark, d))


def _line(spark, d):
    return feeds.line_status_from_json(_responses(spark, d))


def _bike(spark, d):
    return feeds.bike_rows(_responses(spark, d))


def _scorecard(spark, d):
    return kpis.ops_scorecard(_polls(spark, d), _road(spark, d), _line(spark, d), _bike(spark, d))


def transport_ops_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated road, line and bike tables per poll, and the scorecard."""
    out = job_dir(spark, "ops_refresh")
    return ops_refresh.refresh_operations(spark, _responses(spark, tables_dir), _polls(spark, tables_dir), out)


def first_successful_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and feed, the attempt the poller settled on."""
    return responses.first_successful_response(_responses(spark, tables_dir))


def usable_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen responses whose body is a JSON array of objects, with the item count."""
    return responses.usable_responses(_responses(spark, tables_dir))


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily attempts per feed and outcome, for endpoint reliability."""
    return responses.response_outcomes(_responses(spark, tables_dir))


def road_disruptions_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per road disruption item of each usable road response."""
    return _road(spark, tables_dir)


def line_status_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line-and-status entry of each usable line response."""
    return _line(spark, tables_dir)


def bike_points_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bike station of each usable bike response, property values as text."""
    return feeds.bike_points_from_json(_responses(spark, tables_dir))


def cast_bike_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike station rows with counts as INT and flags as BOOLEAN."""
    return _bike(spark, tables_dir)


def feed_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, its road rows if any, else its line rows, in one schema."""
    return feeds.feed_fallback(_road(spark, tables_dir), _line(spark, tables_dir))


# ------------------------------------------------------------------- KPIs

def severity_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road rows with the numeric weight of their severity label."""
    return kpis.severity_weight(_road(spark, tables_dir))


def delayed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line status rows that count as delayed."""
    return kpis.delayed_lines(_line(spark, tables_dir))


def low_supply_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike station rows with three bikes or fewer."""
    return kpis.low_supply_stations(_bike(spark, tables_dir))


def severity_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, road disruptions and their mean severity weight."""
    return kpis.severity_index(_polls(spark, tables_dir), _road(spark, tables_dir))


def tube_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, line status rows, delayed rows and the delay rate in percent."""
    return kpis.tube_delay_rate(_polls(spark, tables_dir), _line(spark, tables_dir))


def bike_stress_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, station rows, low-supply rows and their share in percent."""
    return kpis.bike_stress_rate(_polls(spark, tables_dir), _bike(spark, tables_dir))


def incidents_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, road disruptions per severity label, most frequent first."""
    return kpis.incidents_by_severity(_road(spark, tables_dir))


def lines_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, line status rows per status label, most frequent first."""
    return kpis.lines_by_status(_line(spark, tables_dir))


def lowest_bike_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, the 15 stations with the fewest bikes."""
    return kpis.lowest_bike_stations(_bike(spark, tables_dir))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, disruptions, delayed line rows and bike stations."""
    return kpis.executive_summary(_scorecard(spark, tables_dir))


def scorecard_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily roll-up of the per-poll scorecard."""
    return kpis.scorecard_by_day(_scorecard(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per poll and feed after flattening, zero for an absent feed."""
    resp = _responses(spark, tables_dir)
    return kpis.row_counts(_polls(spark, tables_dir), feeds.road_disruptions_from_json(resp),
                           feeds.line_status_from_json(resp), feeds.bike_points_from_json(resp))


def first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, the first 20 road rows in response order."""
    return kpis.first_rows(_road(spark, tables_dir))


# ----------------------------------------------------------------- health

def road_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, the sorted first 20 disruption ids joined with '|'."""
    return health.road_signature(_polls(spark, tables_dir), _road(spark, tables_dir))


def line_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, the sorted first 50 line:status strings joined with '|'."""
    return health.line_signature(_polls(spark, tables_dir), _line(spark, tables_dir))


def feed_health_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, row counts, signatures and whether they changed since the first poll."""
    return health.feed_health_check(_polls(spark, tables_dir), _road(spark, tables_dir), _line(spark, tables_dir))


# ---------------------------------------------------------------- history

def _parsed_once(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The polls of feed rows that include empty polls, and the rows.  Both are read several times,
    so the few columns that a report needs are stored instead of parsing the bodies each time."""
    ensure_checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    return rows.where("pos = 0").select("poll", F.col("timestamp").alias("poll_time")), rows


def poll_over_poll_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road poll, disruptions added, removed and changed in severity since the previous one."""
    road = feeds.road_disruptions_from_json(_responses(spark, tables_dir), keep_empty=True)
    return history.poll_over_poll_changes(*_parsed_once(road.select("poll", "pos", "timestamp", "disruption_id", "severity")))


def disruption_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disruption, first and last sighting, polls seen and latest severity."""
    return history.disruption_lifetimes(_road(spark, tables_dir))


def disruption_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all polls into a stored state table, then flag active ids."""
    resp = _responses(spark, tables_dir)
    path = job_dir(spark, "disruption_state")
    rows = history.disruption_state_rows(feeds.road_disruptions_from_json(resp))
    state = state_tables.merge_into_table(spark, path, rows, "disruption_id", history.DISRUPTION_STATE_ORDER)
    return history.with_active_flag(state, history.usable_road_polls(resp))


def bike_points_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all polls into a stored station table keyed by bikepoint_id."""
    path = job_dir(spark, "bike_state")
    rows = history.bike_state_rows(_bike(spark, tables_dir))
    state = state_tables.merge_into_table(spark, path, rows, "bikepoint_id", history.BIKE_STATE_ORDER)
    return state.select(*[c for c in history.BIKE_STATE_COLUMNS if c != "last_seen_pos"])


def line_status_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, runs of consecutive line polls with the same set of statuses."""
    line = feeds.line_status_from_json(_responses(spark, tables_dir), keep_empty=True)
    return history.line_status_episodes(*_parsed_once(line.select("poll", "pos", "timestamp", "line_id", "status")))


def bike_station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, reports, mean bikes and low-supply share."""
    return history.bike_station_history(_bike(spark, tables_dir))


def line_delay_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, status rows, delayed rows and their share."""
    return history.line_delay_share(_line(spark, tables_dir))


# -------------------------------------------------------------------- CSV

def csv_snapshot_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive road rows as CSV, one folder per poll, and read them back."""
    path = job_dir(spark, "road_csv")
    write_csv_snapshots(_road(spark, tables_dir), path)
    return read_csv_snapshots(spark, path, ROAD_ROWS)


# -------------------------------------------------------------------- GPS

def _gps(spark, d):
    return tables.read_gps(spark, d)


def gps_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch GPS job's outputs; returns mean speed and pings with a vehicle per zone."""
    return gps_jobs.gps_batch_job(_gps(spark, tables_dir), _responses(spark, tables_dir),
                                  job_dir(spark, "gps_batch"))


def gps_exploration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GPS exploration outputs; returns the one-row summary."""
    return gps_jobs.gps_exploration_job(_gps(spark, tables_dir), job_dir(spark, "gps_exploration"))


def gps_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings reduced to time, vehicle, zone and speed."""
    return gps.gps_project(_gps(spark, tables_dir))


def speed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings over 70 km/h."""
    return gps.speed_alerts(_gps(spark, tables_dir))


def speed_alerts_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest speed alerts, ranked."""
    return gps.speed_alerts_sample(_gps(spark, tables_dir))


def gps_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of speed, latitude and longitude."""
    return gps.gps_describe(_gps(spark, tables_dir))


def avg_speed_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, mean speed and pings with a vehicle id, fastest first."""
    return gps.avg_speed_by_location(_gps(spark, tables_dir))


def speed_stats_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, mean, minimum and maximum speed and speeds counted."""
    return gps.speed_stats_by_location(_gps(spark, tables_dir))


def speed_summary_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone through SQL: records, rounded mean speed and top speed."""
    return gps.speed_summary_sql(_gps(spark, tables_dir))


def mean_speed_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per zone, in zone order."""
    return gps.mean_speed_by_location(_gps(spark, tables_dir))


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct zone values, NULL counting as one."""
    return gps.distinct_locations(_gps(spark, tables_dir))


def overall_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed of all pings to two places."""
    return gps.overall_avg_speed(_gps(spark, tables_dir))


def top_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicle and zone pairs with the highest mean speed."""
    return gps.top_vehicles(_gps(spark, tables_dir))


def gps_dedup_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ping once, with its first landing time."""
    return gps.dedup_pings(_gps(spark, tables_dir))


def hourly_speed_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and clock hour, distinct pings and mean and top speed."""
    return gps.hourly_speed_by_location(gps.dedup_pings(_gps(spark, tables_dir)))


def vehicle_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, activity sessions split at gaps over ten minutes."""
    return gps.vehicle_sessions(gps.dedup_pings(_gps(spark, tables_dir)))


def speeding_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, pings over the limit and their share."""
    return gps.speeding_vehicles(gps.dedup_pings(_gps(spark, tables_dir)))


def approx_vehicles_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, pings and an estimate of distinct vehicles."""
    return gps.approx_vehicles_by_location(_gps(spark, tables_dir))


def speed_quantiles_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, approximate median, 90th and 99th percentile speed."""
    return gps.speed_quantiles_by_location(_gps(spark, tables_dir))


# ------------------------------------------------------------------- text

def employee_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff lines saved as a text folder, read back and parsed; names of
    doctors earning over 40,000."""
    return text_jobs.employee_text_job(spark, tables.read_employee_lines(spark, tables_dir),
                                       job_dir(spark, "employee_text"))


def parse_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff lines split into name, department and salary (lenient)."""
    return text.parse_delimited(tables.read_employee_lines(spark, tables_dir))


def employee_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed staff rows of doctors earning over 40,000."""
    return text.employee_filter(text.parse_delimited(tables.read_employee_lines(spark, tables_dir)))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every space-separated token of the notices, in token order."""
    return text_jobs.word_count_job(tables.read_notice_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent notice tokens."""
    return text.top_words(tables.read_notice_lines(spark, tables_dir))


# --------------------------------------------------------- further reports

def alerts_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and clock hour, pings, alert pings and their share."""
    return gps.alerts_by_zone_hour(gps.dedup_pings(_gps(spark, tables_dir)))


def disruption_durations_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, disruptions and their mean and longest lifetime in hours."""
    return history.disruption_durations_by_category(history.disruption_lifetimes(_road(spark, tables_dir)))


def bike_station_flapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, reports and low-supply flips between consecutive reports."""
    return history.bike_station_flapping(_bike(spark, tables_dir))


def disruption_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and road location, polls with a disruption there and distinct disruptions."""
    return history.disruption_hotspots(_road(spark, tables_dir))


def station_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour of day, reports and mean available bikes."""
    return history.station_daily_profile(_bike(spark, tables_dir))


# ------------------------------------------------- upkeep, fleet and forecasts

def gps_curated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings of known vehicles, each once and cleaned, from the table kept by day."""
    path = job_dir(spark, "pings")
    ping_tables.load_pings(spark, _gps(spark, tables_dir), path)
    return ping_tables.read_pings(spark, path).select(
        "ping_id", "day", "timestamp", "latitude", "longitude", "speed_kmh", "vehicle_id", "location", "received_at")


def vehicle_daily_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day, pings, distance driven and minutes on the road."""
    sorted_pings = ping_tables.sort_pings(_gps(spark, tables_dir))
    return fleet.vehicle_daily_mileage(sorted_pings.where("reason IS NULL"))


def disruption_speed_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disruption, speeds nearby while it was listed and at other times."""
    places = fleet.disruption_places(_responses(spark, tables_dir))
    return fleet.disruption_speed_impact(places, gps.dedup_pings(_gps(spark, tables_dir)))


def disruption_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every road disruption as dated versions of its state."""
    return upkeep.refresh_disruption_versions(spark, _responses(spark, tables_dir), job_dir(spark, "road_history"))


def scorecard_vs_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poll's scorecard figures beside their means over the week before."""
    return kpis.scorecard_vs_usual(_scorecard(spark, tables_dir))


def nearest_bike_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, each station in low supply with the nearest that has bikes to spare."""
    return bikes.nearest_bike_donors(_bike(spark, tables_dir))


def feed_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, day and JSON field, the items that carry and fill it."""
    return health.feed_field_coverage(_responses(spark, tables_dir))


def bike_supply_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last week's bikes per station, forecast from a stored model of the time before."""
    reports = bikes.supply_reports(_bike(spark, tables_dir))
    cutoff = bikes.supply_cutoff(reports).scalar()
    path = job_dir(spark, "supply_model")
    bikes.learn_supply(reports.where(F.col("timestamp") <= cutoff)).write.parquet(path)
    return bikes.forecast_supply(reports.where(F.col("timestamp") > cutoff), spark.read.parquet(path))


def curated_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day, the files of the curated tables before and after merging."""
    path = job_dir(spark, "ops_refresh")
    polls = _polls(spark, tables_dir)
    ops_refresh.write_curated(ops_refresh.flatten(_responses(spark, tables_dir)), polls, path)
    return upkeep.merge_days(spark, path, job_dir(spark, "merged_days"))


# ------------------------------------------------ the city in time and space

def _known_pings(spark, d):
    """Pings of known vehicles, each once and cleaned."""
    return ping_tables.sort_pings(_gps(spark, d)).where("reason IS NULL")


def speed_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and pings per map tile at every zoom level."""
    return city_map.speed_map_tiles(_known_pings(spark, tables_dir))


def stop_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas where several vehicles stood still."""
    ensure_checkpoint_root(spark)
    return city_map.stop_hotspots(_known_pings(spark, tables_dir))


def works_that_coincide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring disruptions that polls listed together."""
    return works.works_that_coincide(_road(spark, tables_dir), fleet.disruption_places(_responses(spark, tables_dir)))


def reissued_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disruptions that continue an earlier one under a new id."""
    ensure_checkpoint_root(spark)
    return works.reissued_disruptions(_road(spark, tables_dir), fleet.disruption_places(_responses(spark, tables_dir)))


def supply_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bike station's usual supply changed."""
    return bikes.supply_shifts(_bike(spark, tables_dir))


def road_state_at_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each speed alert with the road network's state as last polled."""
    alerts = gps.speed_alerts(gps.dedup_pings(_gps(spark, tables_dir)))
    usable = history.usable_road_polls(_responses(spark, tables_dir)).select("poll")
    return kpis.road_state_at_alert(alerts, _polls(spark, tables_dir).join(usable, "poll"), _road(spark, tables_dir))


def unique_vehicles_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and date, about how many vehicles were active in the last 7 and 30 days."""
    path = job_dir(spark, "fleet_reach")
    fleet_reach.add_to_reach(spark, _known_pings(spark, tables_dir), path)
    return fleet_reach.vehicles_in_windows(spark.read.parquet(path))


def network_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour, the last known state of roads, lines and bikes beside the fleet's traffic."""
    root = job_dir(spark, "dashboard")
    dashboard.refresh_dashboard(spark, _responses(spark, tables_dir), _polls(spark, tables_dir), _gps(spark, tables_dir), root)
    return dashboard.read_dashboard(spark, root)
