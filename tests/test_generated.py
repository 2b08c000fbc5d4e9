"""Generated sources: ranges, sums and sample pings."""

from transitlens.operators import gps
from transitlens.sources.generated import generate_gps_pings, range_source, range_sum, table_from_rows


def test_range_and_sum(spark):
    assert range_source(spark, 1, 21).count() == 20
    assert range_sum(range_source(spark, 1, 21)).first()["sum"] == 210
    assert range_sum(range_source(spark, 5, 5)).first()["sum"] == 0
    nums = table_from_rows(spark, [(v,) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17]], "id long")
    assert nums.count() == 17


def test_sample_pings_ranges_and_partition_independence(spark):
    a = generate_gps_pings(spark, 2000, seed=7)
    rows = a.collect()
    assert len(rows) == 2000 and len({r.ping_id for r in rows}) == 2000
    assert all(51.3 <= r.latitude <= 51.7 and -0.4 <= r.longitude <= 0.2 and 0 <= r.speed_kmh <= 80 for r in rows)
    assert all(1000 <= int(r.vehicle_id[4:]) <= 9999 for r in rows)
    assert {r.location for r in rows} <= {"London", "Manchester", "Birmingham", "Leeds"}
    b = generate_gps_pings(spark, 2000, seed=7).repartition(13)
    assert sorted(tuple(r) for r in b.collect()) == sorted(tuple(r) for r in rows)
    assert gps.avg_speed_by_location(a).count() <= 4
