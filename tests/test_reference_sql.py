"""Every batch report equals its DuckDB reference statement over the same
landed tables, at sf0.01 and on the table set with nulls, repeated rows and
repeated keys."""

import pytest

from tests.conftest import tables_dir
from tests.oracle import compare, duckdb_result
from transitlens.plans import catalog
from transitlens.sql_reference import reference_sql

SQL = reference_sql()
BATCH = sorted(SQL)

# Doubles may differ by rounding error alone.
TOLERANCE = 1e-9


def test_every_statement_has_a_report():
    missing = [name for name in SQL if not hasattr(catalog, name)]
    assert missing == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_report_matches_reference_sql(spark, name, scale):
    d = tables_dir(scale)
    got = getattr(catalog, name)(spark, d).toPandas()
    want = duckdb_result(d, SQL[name])
    problems = compare(got, want, atol=TOLERANCE)
    assert problems == [], "\n".join(problems)


def _is_sorted(rows, key):
    keys = [key(r) for r in rows]
    return all(a <= b for a, b in zip(keys, keys[1:]))


def _nulls_first(v):
    return (v is not None, v if v is not None else "")


def _desc_nulls_last(v):
    return (v is None, -(v if v is not None else 0))


def test_ordered_reports_come_in_order(spark):
    d = tables_dir("sf0.01")
    inc = catalog.incidents_by_severity(spark, d).collect()
    assert _is_sorted(inc, lambda r: (r.poll, -r.incidents, _nulls_first(r.severity)))
    lines = catalog.lines_by_status(spark, d).collect()
    assert _is_sorted(lines, lambda r: (r.poll, -r.line_count, _nulls_first(r.status)))
    assert _is_sorted(catalog.avg_speed_by_location(spark, d).collect(), lambda r: _desc_nulls_last(r.avg_speed))
    assert _is_sorted(catalog.speed_summary_sql(spark, d).collect(), lambda r: _desc_nulls_last(r.avg_speed))
    assert _is_sorted(catalog.mean_speed_by_location(spark, d).collect(), lambda r: _nulls_first(r.location))
    words = [r.word for r in catalog.word_count_job(spark, d).collect()]
    assert words == sorted(words)
    for name in ("top_vehicles", "top_words", "speed_alerts_sample"):
        ranks = [r["rank"] for r in getattr(catalog, name)(spark, d).collect()]
        assert ranks == list(range(1, len(ranks) + 1))
