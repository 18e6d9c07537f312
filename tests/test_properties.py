"""Properties over generated inputs: joins add up, layouts agree, rankings and
row positions match brute force."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.operators import relational as R
from meterline.plans import questions as Q
from meterline.plans.basics import dearest_routes
from meterline.sinks.tables import write_table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.one_of(st.none(), st.integers(min_value=0, max_value=12))


@SETTINGS
@given(trip_ids=st.lists(ids, max_size=40), zone_ids=st.sets(st.integers(min_value=0, max_value=12)))
def test_matched_orphan_and_null_rows_add_up(spark, trip_ids, zone_ids):
    trips = spark.createDataFrame([(i,) for i in trip_ids], "PULocationID long")
    zones = spark.createDataFrame([(z, f"z{z}") for z in sorted(zone_ids)], "LocationID long, Zone string")
    matched = R.lookup(trips, zones, "PULocationID", "LocationID", {"Zone": "Zone"}).count()
    orphaned = R.orphans(trips, "PULocationID", zones, "LocationID").count()
    nulls = sum(1 for i in trip_ids if i is None)
    assert matched + orphaned + nulls == len(trip_ids)
    assert R.keep_matching(trips, zones, "PULocationID", "LocationID").count() == matched


trip_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=1, max_value=3)),
        st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2019, 5, 28), max_value=dt.datetime(2019, 6, 4))),
    ),
    max_size=60,
)


@SETTINGS
@given(rows=trip_rows)
def test_layouts_never_change_the_answer(spark, rows):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, "VendorID long, tpep_pickup_datetime timestamp_ntz")
    plain = write_table(df, "prop_plain", root)
    by_day = write_table(df, "prop_by_day", root, partition_day="tpep_pickup_datetime",
                         day_column="pickup_day", split_by=["tpep_pickup_datetime"])
    clustered = write_table(df, "prop_clustered", root, partition_day="tpep_pickup_datetime",
                            day_column="pickup_day", cluster_by=["VendorID"],
                            split_by=["tpep_pickup_datetime"])
    expected = sum(1 for v, t in rows if v == 1 and t is not None
                   and dt.date(2019, 5, 30) <= t.date() <= dt.date(2019, 6, 2))
    for table, day in ((plain, None), (by_day, "pickup_day"), (clustered, "pickup_day")):
        assert Q.vendor_trips(table, 1, "2019-05-30", "2019-06-02", day).first().trips == expected
    assert Counter(tuple(r) for r in by_day.select("VendorID", "tpep_pickup_datetime").collect()) == Counter(rows)


route_rows = st.lists(
    st.tuples(ids, ids, st.one_of(st.none(), st.integers(min_value=-50, max_value=200).map(float))),
    min_size=1, max_size=50,
)


@SETTINGS
@given(rows=route_rows, k=st.integers(min_value=1, max_value=6))
def test_top_k_matches_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, total_amount double")
    groups: dict[tuple, list] = {}
    for pu, do, amount in rows:
        groups.setdefault((pu, do), []).append(amount)

    def mean(values):
        present = [v for v in values if v is not None]
        return sum(present) / len(present) if present else None

    def key(item):
        (pu, do), values = item
        m = mean(values)
        return (m is not None, -(m or 0.0), pu is not None, pu or 0, do is not None, do or 0)

    ranked = sorted(groups.items(), key=key)[:k]
    got = dearest_routes(df, k).orderBy("rank").collect()
    assert [(r.PULocationID, r.DOLocationID, r.num_of_trips) for r in got] == [
        (pu, do, len(v)) for (pu, do), v in ranked
    ]
    assert [r["rank"] for r in got] == list(range(1, len(ranked) + 1))
