"""The GPS batch and exploration jobs.

Each job delivers several outputs, written as Parquet folders under a new
output root (existing folders are never replaced), and returns its
headline DataFrame.  Every output is its own
Spark job over the same declared-schema scan; column pruning keeps each
scan to the columns it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from transitlens.operators import feeds, gps, kpis


def _deliver(outputs: dict[str, DataFrame], out_root: str) -> None:
    """Write every output; the writes are independent jobs, submitted
    together so small ones share the cluster."""
    def write(name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        for future in [pool.submit(write, name, df) for name, df in outputs.items()]:
            future.result()


def gps_batch_job(gps_pings: DataFrame, responses: DataFrame, out_root: str) -> DataFrame:
    """Describe the pings, summarise speed by zone, sample speed alerts,
    then load traffic rows with the line-status fallback and take a first
    look at them.  Returns the per-zone summary."""
    road = feeds.road_disruptions_from_json(responses)
    line = feeds.line_status_from_json(responses)
    summary = gps.avg_speed_by_location(gps_pings)
    _deliver(
        {
            "gps_describe": gps.gps_describe(gps_pings),
            "avg_speed_by_location": summary,
            "speed_alerts_sample": gps.speed_alerts_sample(gps_pings),
            "traffic": feeds.feed_fallback(road, line),
            "traffic_first_rows": kpis.first_rows(road),
        },
        out_root,
    )
    return summary


def gps_exploration_job(gps_pings: DataFrame, out_root: str) -> DataFrame:
    """Statistics, alerts, per-zone summaries in DataFrame and SQL form,
    top vehicles and zone means; returns the one-row summary."""
    _deliver(
        {
            "gps_describe": gps.gps_describe(gps_pings),
            "speed_alerts": gps.gps_project(gps.speed_alerts(gps_pings)),
            "avg_speed_by_location": gps.avg_speed_by_location(gps_pings),
            "speed_stats_by_location": gps.speed_stats_by_location(gps_pings),
            "speed_summary_sql": gps.speed_summary_sql(gps_pings),
            "top_vehicles": gps.top_vehicles(gps_pings),
            "mean_speed_by_location": gps.mean_speed_by_location(gps_pings),
        },
        out_root,
    )
    return gps.gps_summary(gps_pings)
