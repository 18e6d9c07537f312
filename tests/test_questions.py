"""Analytic questions against the same answers in SQL, plus order and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparisons import assert_same_rows, is_sorted_desc_nulls_first, rows_of, sql_rows
from meterline.plans import questions as Q

CASES = [
    (Q.run_trips_on_day, Q.TRIPS_ON_DAY_SQL),
    (Q.run_largest_tip_by_day, Q.LARGEST_TIP_BY_DAY_SQL),
    (Q.run_top_destinations, Q.TOP_DESTINATIONS_SQL),
    (Q.run_priciest_routes, Q.PRICIEST_ROUTES_SQL),
    (Q.run_priciest_routes_named, Q.PRICIEST_ROUTES_NAMED_SQL),
    (Q.run_fhv_year_summary, Q.FHV_YEAR_SUMMARY_SQL),
    (Q.run_fhv_trips_for_bases, Q.FHV_TRIPS_FOR_BASES_SQL),
    (Q.run_vendors_in_period, Q.VENDORS_IN_PERIOD_SQL),
    (Q.run_vendor_trip_count, Q.VENDOR_TRIP_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


def test_order_of_sorted_answers(spark, small):
    tips = [r.max_tip for r in Q.run_largest_tip_by_day(spark, small).collect()]
    assert tips and is_sorted_desc_nulls_first(tips)
    pax = [r.passenger_count for r in Q.run_trips_on_day(spark, small).collect()]
    assert pax and is_sorted_desc_nulls_first(pax)
    means = [r.avg_total_amount for r in Q.run_priciest_routes_named(spark, small).collect()]
    assert is_sorted_desc_nulls_first(means)
    dest = [r.destination for r in Q.run_top_destinations(spark, small).collect()]
    assert dest == sorted(dest, reverse=True)


def test_second_bound_versus_day_bound(spark):
    ts = [
        dt.datetime(2019, 6, 15, 0, 0, 0),
        dt.datetime(2019, 6, 15, 23, 59, 59),
        dt.datetime(2019, 6, 15, 23, 59, 59, 500000),
        dt.datetime(2019, 6, 16, 0, 0, 0),
    ]
    df = spark.createDataFrame([(t,) for t in ts], "tpep_pickup_datetime timestamp_ntz")
    from meterline.operators import relational as R

    by_second = R.between_times(df, "tpep_pickup_datetime", "2019-06-15 00:00:00", "2019-06-15 23:59:59")
    by_day = R.between_days(df, "tpep_pickup_datetime", "2019-06-15", "2019-06-15")
    assert by_second.count() == 2
    assert by_day.count() == 3


def test_nulls_sort_first(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "passenger_count long")
    from meterline.operators import relational as R

    assert [r[0] for r in R.sort_desc(df, "passenger_count").collect()] == [None, 3, 1]


def test_preview_is_a_subset(spark, small):
    got = Q.run_table_preview(spark, small).collect()
    assert len(got) == 100
    stations = {tuple(r) for r in spark.read.parquet(f"{small}/bike_stations.parquet").collect()}
    assert len({tuple(r) for r in got}) == 100
    assert all(tuple(r) in stations for r in got)


def test_routes_named_keep_every_route(spark, small):
    named = Q.run_priciest_routes_named(spark, small)
    plain = Q.run_priciest_routes(spark, small)
    assert named.count() == plain.count()
    assert named.filter(F.col("route").isNull()).count() == 0


def test_filters_and_columns_reach_the_scan(spark, small):
    from comparisons import plan_text

    plan = plan_text(Q.run_trips_on_day(spark, small))
    scan = plan.split("Scan parquet")[-1]
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in scan
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "tip_amount" not in read_schema and "source_file" not in read_schema


def test_aggregation_combines_before_the_shuffle(spark, small):
    from comparisons import plan_text

    plan = plan_text(Q.run_priciest_routes(spark, small))
    assert plan.count("HashAggregate") >= 2
    assert "partial_avg" in plan and "partial_count" in plan
