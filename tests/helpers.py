"""Small builders for hand-written test rows."""

import datetime as dt
import json

from transitlens import schemas

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def response(response_id, poll, feed, attempt, status, body, minutes=0, url=None, poll_time=None):
    """One landed response row; ``body`` may be a Python object (encoded as
    JSON) or raw text."""
    text = body if (body is None or isinstance(body, str)) else json.dumps(body)
    when = poll_time or (T0 + dt.timedelta(minutes=10 * poll))
    return (response_id, poll, when, feed, attempt, url or f"https://api.example/{feed}/{attempt}", status, text,
            when + dt.timedelta(minutes=minutes))


def responses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def polls_df(spark, polls):
    return spark.createDataFrame([(p, T0 + dt.timedelta(minutes=10 * p)) for p in polls], schemas.FEED_POLLS)


def road_item(i, severity="Moderate", **extra):
    item = {"$type": "RoadDisruption", "id": i, "category": "Works", "severity": severity,
            "location": "[A1] Some Road", "comments": "Lane closed.", "lastModifiedTime": "2026-03-01T10:00:00Z"}
    item.update(extra)
    return item


def line_item(i, *statuses, name=None):
    return {"id": i, "name": name or i.title(),
            "lineStatuses": [{"statusSeverityDescription": s} for s in statuses]}


def bike_item(i, props, lat=51.5, lon=-0.1, name=None):
    return {"id": i, "commonName": name or f"Station {i}", "lat": lat, "lon": lon,
            "additionalProperties": [{"key": k, "value": v} for k, v in props]}
