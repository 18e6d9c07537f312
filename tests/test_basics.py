"""Filters, joins, aggregates, orderings and column functions against SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparisons import assert_same_rows, is_sorted_desc_nulls_first, plan_text, rows_of, sql_rows
from meterline.functions import columns as C
from meterline.operators import relational as R
from meterline.plans import basics as B

CASES = [
    (B.run_filter_timestamp_between, B.FILTER_TIMESTAMP_BETWEEN_SQL),
    (B.run_filter_date_between, B.FILTER_DATE_BETWEEN_SQL),
    (B.run_filter_equals_and, B.FILTER_EQUALS_AND_SQL),
    (B.run_filter_in_list, B.FILTER_IN_LIST_SQL),
    (B.run_filter_not_equal, B.FILTER_NOT_EQUAL_SQL),
    (B.run_filter_like_contains, B.FILTER_LIKE_CONTAINS_SQL),
    (B.run_join_inner_lookup, B.JOIN_INNER_LOOKUP_SQL),
    (B.run_join_semi_in_subquery, B.JOIN_SEMI_IN_SUBQUERY_SQL),
    (B.run_join_role_playing, B.JOIN_ROLE_PLAYING_SQL),
    (B.run_join_anti_orphans, B.JOIN_ANTI_ORPHANS_SQL),
    (B.run_agg_count, B.AGG_COUNT_SQL),
    (B.run_agg_count_distinct, B.AGG_COUNT_DISTINCT_SQL),
    (B.run_distinct_values, B.DISTINCT_VALUES_SQL),
    (B.run_agg_max_by_day, B.AGG_MAX_BY_DAY_SQL),
    (B.run_agg_count_by_keys, B.AGG_COUNT_BY_KEYS_SQL),
    (B.run_agg_count_avg, B.AGG_COUNT_AVG_SQL),
    (B.run_sort_desc, B.SORT_DESC_SQL),
    (B.run_sort_by_aggregate, B.SORT_BY_AGGREGATE_SQL),
    (B.run_top_k, B.TOP_K_SQL),
    (B.run_union_all, B.UNION_ALL_SQL),
    (B.run_month_label, B.MONTH_LABEL_SQL),
    (B.run_payment_type_label, B.PAYMENT_TYPE_LABEL_SQL),
    (B.run_trip_surrogate_key, B.TRIP_SURROGATE_KEY_SQL),
    (B.run_cast_integer, B.CAST_INTEGER_SQL),
    (B.run_project_rename, B.PROJECT_RENAME_SQL),
    (B.run_tag_literal, B.TAG_LITERAL_SQL),
    (B.run_cte_chain, B.CTE_CHAIN_SQL),
    (B.run_date_of_timestamp, B.DATE_OF_TIMESTAMP_SQL),
    (B.run_cast_timestamp, B.CAST_TIMESTAMP_SQL),
    (B.run_string_lower, B.STRING_LOWER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


def test_sorted_outputs(spark, small):
    pax = [r.passenger_count for r in B.run_sort_desc(spark, small).collect()]
    assert is_sorted_desc_nulls_first(pax)
    trips = [r.trips for r in B.run_sort_by_aggregate(spark, small).collect()]
    assert trips == sorted(trips, reverse=True)
    ranks = [r["rank"] for r in B.run_top_k(spark, small).collect()]
    assert ranks == list(range(1, 11))


def test_limit_rows_is_a_sub_multiset(spark, small):
    got = Counter(tuple(r) for r in B.run_limit_rows(spark, small).collect())
    table = Counter(tuple(r) for r in spark.read.parquet(f"{small}/fhv_trips.parquet").collect())
    assert sum(got.values()) == 10
    assert all(table[k] >= n for k, n in got.items())


def test_trip_key_laws(spark):
    t = dt.datetime(2019, 1, 1, 10, 0, 0)
    rows = [(1, t), (1, t), (2, t), (None, t), (1, t.replace(microsecond=1)), (1, None), (None, None)]
    df = spark.createDataFrame(rows, "VendorID long, tpep_pickup_datetime timestamp_ntz")
    keys = [r[0] for r in df.select(C.trip_key("VendorID", "tpep_pickup_datetime")).collect()]
    assert keys[0] == keys[1]
    assert len(set(keys)) == 6 and all(keys)


def test_zone_id_rounding(spark):
    df = spark.createDataFrame([("1.0",), ("2.5",), (None,), ("NA",), ("",), ("-2.5",)], "raw string")
    got = [r[0] for r in df.select(C.to_zone_id("raw")).collect()]
    assert got == [1, 3, None, None, None, -3]
    nums = spark.createDataFrame([(1.0,), (2.5,), (None,)], "raw double")
    assert [r[0] for r in nums.select(C.to_zone_id("raw")).collect()] == [1, 3, None]


def test_decode_unknown_codes_are_null(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "payment_type long")
    got = [r[0] for r in df.select(C.decode("payment_type")).collect()]
    assert got == ["Credit card", None, None]


def test_repeated_zone_ids(spark):
    """A repeated zone id doubles an inner lookup but not a semi join."""
    trips = spark.createDataFrame([(7,)], "PULocationID long")
    zones = spark.createDataFrame([(7, "A"), (7, "B")], "LocationID long, Zone string")
    assert R.lookup(trips, zones, "PULocationID", "LocationID", {"Zone": "Zone"}).count() == 2
    assert R.keep_matching(trips, zones, "PULocationID", "LocationID").count() == 1


def test_contains_is_literal_and_case_blind(spark):
    zones = spark.createDataFrame(
        [(1, "Central Park"), (2, "North CENTRAL PARK"), (3, "50%_off"), (4, "50 off"), (5, None)],
        "LocationID long, Zone string",
    )

    def hits(text):
        return sorted(r[0] for r in zones.filter(R.name_contains("Zone", text)).collect())

    assert hits("central park") == [1, 2]
    assert hits("%_") == [3]


def test_count_and_mean_skip_nulls_only_in_mean(spark):
    df = spark.createDataFrame([(1, 2, 10.0), (1, 2, 20.0), (1, 2, None)],
                               "PULocationID long, DOLocationID long, total_amount double")
    row = R.count_and_mean(df, ["PULocationID", "DOLocationID"], "total_amount").first()
    assert row.num_of_trips == 3 and row.avg_total_amount == 15.0


def test_empty_count_is_zero(spark):
    df = spark.createDataFrame([], "x long")
    assert R.count_rows(df).first().trips == 0


def test_distinct_keeps_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "VendorID long")
    assert R.distinct_values(df, "VendorID").count() == 3
    assert R.count_distinct(df, "VendorID", "n").first().n == 2


def test_zones_broadcast_in_plan(spark, small):
    plan = plan_text(B.run_join_role_playing(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_hour_start_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30, 5, 7),), (None,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(C.hour_start("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2019, 3, 10, 2, 0), None]


def test_utc_wall_clock_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2019-11-03 05:30 UTC is 01:30 in New York's repeated (fall-back) hour.
        df = spark.createDataFrame([(1572759000123456,), (0,), (None,)], "m long").select(
            F.timestamp_micros("m").alias("instant"))
        got = [r[0] for r in df.select(C.utc_wall_clock("instant")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2019, 11, 3, 5, 30, 0, 123456), dt.datetime(1970, 1, 1), None]


def test_texts_of_times_ignore_session_zone(spark):
    t = dt.datetime(2019, 3, 10, 2, 30, 5, 7)
    df = spark.createDataFrame([(t,), (None,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in df.select(F.col("t").cast("string"), C.month_label("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2019-03-10 02:30:05.000007", "2019-03"), (None, None)]


def test_unique_check_reports_repeated_zone_id(spark):
    from meterline.operators.checks import unique

    zones = spark.createDataFrame([(7, "A"), (7, "B"), (8, "C"), (None, "D"), (None, "E")],
                                  "LocationID long, Zone string")
    assert [tuple(r) for r in unique(zones, "LocationID").collect()] == [(7, 2)]
