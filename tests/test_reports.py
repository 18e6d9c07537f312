"""Reports against the same answers in SQL; estimates against exact answers."""

from __future__ import annotations

import pytest

from comparisons import assert_same_rows, rows_of, sql_rows
from meterline.plans import reports as P

CASES = [
    (P.run_late_rows_by_file, P.LATE_ROWS_BY_FILE_SQL),
    (P.run_monthly_trip_volume, P.MONTHLY_TRIP_VOLUME_SQL),
    (P.run_base_monthly_trips, P.BASE_MONTHLY_TRIPS_SQL),
    (P.run_exact_duplicate_rows, P.EXACT_DUPLICATE_ROWS_SQL),
    (P.run_revenue_by_zone_month, P.REVENUE_BY_ZONE_MONTH_SQL),
    (P.run_borough_flow_matrix, P.BOROUGH_FLOW_MATRIX_SQL),
    (P.run_null_profile, P.NULL_PROFILE_SQL),
    (P.run_zone_trip_share, P.ZONE_TRIP_SHARE_SQL),
    (P.run_borough_hourly_demand, P.BOROUGH_HOURLY_DEMAND_SQL),
    (P.run_impossible_trips_by_file, P.IMPOSSIBLE_TRIPS_BY_FILE_SQL),
    (P.run_tip_rate_by_payment, P.TIP_RATE_BY_PAYMENT_SQL),
    (P.run_dispatch_base_coverage, P.DISPATCH_BASE_COVERAGE_SQL),
    (P.run_airport_trip_fares, P.AIRPORT_TRIP_FARES_SQL),
    (P.run_congestion_surcharge_coverage, P.CONGESTION_SURCHARGE_COVERAGE_SQL),
    (P.run_passenger_count_profile, P.PASSENGER_COUNT_PROFILE_SQL),
    (P.run_rate_code_mix, P.RATE_CODE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(sql_rows(folder, """
        SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.csv$', 1), count(DISTINCT dispatching_base_num)
        FROM fhv_trips GROUP BY 1"""))
    got = dict(rows_of(P.run_approx_distinct_bases_by_month(spark, folder)))
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.source_month: r for r in P.run_fare_quantiles_by_month(spark, folder).collect()}
    values = {}
    for month, amount in sql_rows(folder, """
            SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.csv$', 1), total_amount
            FROM yellow_trips WHERE total_amount IS NOT NULL"""):
        values.setdefault(month, []).append(amount)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[max(0, int((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((q + 0.01) * n))]
            value = getattr(got[month], name)
            assert lo <= value <= hi and value in vals, (month, name, value, lo, hi)


def test_trip_speeds_ignore_session_zone(spark):
    import datetime as dt

    rows = [("f.csv", dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 3, 30), 150.0),
            ("f.csv", dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 1, 30), 0.0)]
    df = spark.createDataFrame(rows, "source_file string, p timestamp_ntz, d timestamp_ntz, dist double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = P.impossible_trips(df, "p", "d", "dist").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # Two wall-clock hours for 150 miles is 75 mph: not too fast.
    assert (got.rows, got.dropoff_not_after_pickup, got.zero_distance, got.too_fast) == (2, 1, 1, 0)
