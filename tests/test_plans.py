"""Physical plans: no Python evaluation anywhere, top-k reports planned as
limits, and the per-poll scorecard aggregated with a single shuffle."""

import re

import pytest

from tests.conftest import tables_dir
from transitlens.operators import feeds, kpis
from transitlens.plans import catalog
from transitlens.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
REPORTS = sorted(n for n, f in vars(catalog).items() if callable(f) and not n.startswith("_")
                 and getattr(f, "__module__", "") == catalog.__name__)
WRITING = {"transport_ops_refresh", "disruption_current_state", "bike_points_latest", "csv_snapshot_sink",
           "gps_batch_job", "gps_exploration_job", "employee_text_job"}


def _plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", [n for n in REPORTS if n not in WRITING])
def test_no_python_evaluation(spark, capsys, name):
    plan = _plan(getattr(catalog, name)(spark, tables_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_reports_are_limits(spark, capsys):
    d = tables_dir("sf0.001")
    assert "TakeOrderedAndProject" in _plan(catalog.top_vehicles(spark, d), capsys)
    assert "TakeOrderedAndProject" in _plan(catalog.top_words(spark, d), capsys)
    assert "WindowGroupLimit" in _plan(catalog.lowest_bike_stations(spark, d), capsys)


def test_scorecard_aggregates_once_per_poll(spark, capsys):
    d = tables_dir("sf0.001")
    responses, polls = tables.read_responses(spark, d), tables.read_polls(spark, d)
    card = kpis.ops_scorecard(polls, feeds.road_disruptions_from_json(responses),
                              feeds.line_status_from_json(responses), feeds.bike_rows(responses))
    plan = _plan(card, capsys)
    assert "Join" not in plan
    # one shuffle per feed for the response choice, keyed (poll, feed), and
    # a single one keyed by poll for the whole scorecard
    assert len(re.findall(r"hashpartitioning\(poll#\d+L?, feed#\d+, \d+\)", plan)) == 3
    assert len(re.findall(r"hashpartitioning\(poll#\d+L?, \d+\)", plan)) == 1


@pytest.mark.parametrize("name", ["poll_over_poll_changes", "line_status_episodes"])
def test_history_reports_read_stored_rows_instead_of_parsing_again(spark, capsys, name):
    assert "from_json" not in _plan(getattr(catalog, name)(spark, tables_dir("sf0.001")), capsys)
