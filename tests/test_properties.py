"""Property tests: the column parsers agree with plain-Python statements of
the same rules on generated text, including signs, spaces, tabs, dots,
exponents and non-ASCII digits."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.functions.values import decimal_text_to_int, integer_text_to_long, text_to_bool
from transitlens.operators.text import word_count

ALPHABET = list("0123456789+-. \tabeEn/") + ["\u0663", "\u00a0"]
WORDS = ["true", "FALSE", "trUe", "3.7", " 42 ", "n/a", "", "-0.5", "1e3", "99999999999999999999"]
texts = st.lists(
    st.one_of(st.text(alphabet=st.sampled_from(ALPHABET), max_size=12), st.sampled_from(WORDS)),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
WS = " \t\n\x0b\f\r"


def py_decimal_to_int(s):
    core = s.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", core):
        return None
    try:
        value = int(Decimal(core))
    except InvalidOperation:
        return None
    return value if INT_MIN <= value <= INT_MAX else None


def py_integer(s):
    core = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", core):
        return None
    value = int(core)
    return value if LONG_MIN <= value <= LONG_MAX else None


def py_bool(s):
    return {"true": True, "false": False}.get(s.lower())


@SETTINGS
@given(values=texts)
def test_parsers_match_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v",
        decimal_text_to_int(F.col("v")).alias("i"),
        integer_text_to_long(F.col("v")).alias("l"),
        text_to_bool(F.col("v")).alias("b"),
    ).collect()
    for r in got:
        assert r.i == py_decimal_to_int(r.v), r.v
        assert r.l == py_integer(r.v), r.v
        assert r.b == py_bool(r.v), r.v


@SETTINGS
@given(values=texts)
def test_word_count_matches_split_on_single_spaces(spark, values):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")
    got = {r.word: r["count"] for r in word_count(lines).collect()}
    want = {}
    for v in values:
        for token in v.split(" "):
            want[token] = want.get(token, 0) + 1
    assert got == want


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "a", "b"]), st.integers(0, 20_000)),
    min_size=1, max_size=120,
)


@SETTINGS
@given(rows=rows_strategy, gap=st.integers(0, 900), width=st.integers(1, 4000))
def test_segments_match_a_sequential_scan(spark, rows, gap, width):
    import datetime as dt

    from transitlens.functions.sequences import segments, time_bucket

    t0 = dt.datetime(2026, 3, 2)
    data = [(k, t0 + dt.timedelta(seconds=s), i) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, ts timestamp_ntz, id long")

    def opens(prev, cur):
        return F.timestamp_diff("SECOND", prev["ts"], cur["ts"]) > F.lit(gap)

    got = segments(df, ["key"], ["ts", "id"], time_bucket("ts", width), ["ts"], opens, out="seg")
    got = {r.id: r.seg.id for r in got.select("id", "seg").collect()}
    want = {}
    for key in {k for k, _, _ in data}:
        seg, prev = None, None
        for k, ts, i in sorted((r for r in data if r[0] == key), key=lambda r: (r[1], r[2])):
            if prev is None or (ts - prev).total_seconds() > gap:
                seg = i
            want[i] = seg
            prev = ts
    assert got == want


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 4000))
def test_previous_row_and_dense_index_match_plain_order(spark, rows, width):
    import datetime as dt

    from transitlens.functions.sequences import dense_index, time_bucket, with_previous

    t0 = dt.datetime(2026, 3, 2)
    data = [(k, t0 + dt.timedelta(seconds=s), i) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, ts timestamp_ntz, id long")
    prev = {r.id: r.p for r in with_previous(df, ["key"], ["ts", "id"], time_bucket("ts", width), ["id"])
            .select("id", F.col("prev.id").alias("p")).collect()}
    index = {r.id: r.k for r in dense_index(df, ["ts", "id"], time_bucket("ts", width), out="k").collect()}
    ordered = sorted(data, key=lambda r: (r[1], r[2]))
    assert index == {r[2]: n for n, r in enumerate(ordered)}
    want = {}
    for key in {k for k, _, _ in data}:
        last = None
        for _, _, i in (r for r in ordered if r[0] == key):
            want[i] = last
            last = i
    assert prev == want
