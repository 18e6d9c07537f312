"""Staging, dimension and fact models, checks and the build."""

from __future__ import annotations

import datetime as dt

import pytest

from comparisons import assert_same_rows, rows_of, sql_rows
from meterline.operators.checks import Check, run_checks
from meterline.plans import models as M

CASES = [
    (M.run_stg_fhv_trips, M.STG_FHV_TRIPS_SQL),
    (M.run_dim_zones, M.DIM_ZONES_SQL),
    (M.run_stg_metered_trips, M.STG_METERED_TRIPS_SQL),
    (M.run_fact_trips, M.FACT_TRIPS_SQL),
    (M.run_fact_fhv_trips, M.FACT_FHV_TRIPS_SQL),
    (M.run_check_relationships, M.CHECK_RELATIONSHIPS_SQL),
    (M.run_check_unique, M.CHECK_UNIQUE_SQL),
    (M.run_check_not_null, M.CHECK_NOT_NULL_SQL),
    (M.run_check_report, M.CHECK_REPORT_SQL),
    (M.run_build_models, M.BUILD_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


def test_fact_has_27_columns(spark, tiny):
    fact = M.run_fact_trips(spark, tiny)
    assert fact.columns == M.FACT_COLUMNS and len(fact.columns) == 27


def test_test_run_caps_at_100(spark, small):
    capped = M.run_limit_test_run(spark, small)
    assert capped.count() == 100
    full = M.run_stg_fhv_trips(spark, small)
    assert full.count() > 100


def test_cap_keeps_fewer_rows_whole(spark):
    rows = [("B00001", dt.datetime(2019, 3, 1, 10), dt.datetime(2019, 3, 1, 11), 1, 2, None, None)] * 5
    fhv = spark.createDataFrame(
        rows, "dispatching_base_num string, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, SR_Flag long, "
        "Affiliated_base_number string",
    )
    assert M.stage_fhv(fhv).count() == 5


def test_fact_drops_unknown_and_unmatched_ends(spark):
    zones = spark.createDataFrame(
        [(1, "Manhattan", "A"), (2, "Unknown", "B"), (3, None, "C"), (4, "Queens", "D")],
        "LocationID long, Borough string, Zone string",
    )
    trips = spark.createDataFrame(
        [(1, 4), (None, 4), (99, 4), (2, 4), (3, 4)],
        "pickup_locationid long, dropoff_locationid long",
    )
    got = M.enrich_with_zones(trips, zones).collect()
    assert [(r.pickup_locationid, r.dropoff_zone) for r in got] == [(1, "D")]
    staged_checks = run_checks(
        trips, "t", [Check("relationships", "pickup_locationid", "warn", zones, "LocationID")]
    ).collect()
    assert staged_checks[0].failures == 1 and staged_checks[0].status == "warn"


def test_report_grades(spark):
    zones = spark.createDataFrame([(1,)], "LocationID long")
    staged = spark.createDataFrame(
        [(1, 1, "B1"), (5, 1, "B1"), (1, 7, None)],
        "pickup_locationid long, dropoff_locationid long, dispatching_base_num string",
    )
    report = {r.column_name + r.check: r for r in run_checks(staged, "stg", M.staged_fhv_checks(zones)).collect()}
    assert report["pickup_locationidrelationships"].status == "warn"
    assert report["dropoff_locationidrelationships"].status == "error"
    assert report["dispatching_base_numunique"].failures == 1
    assert report["dispatching_base_numnot_null"].failures == 1


def test_build_single_model_with_upstream(spark, tiny, scratch_dir):
    from meterline import tables

    out = M.build_models(
        spark, tables.zones(spark, tiny), tables.trips(spark, tiny, "fhv"),
        tables.trips(spark, tiny, "green"), tables.trips(spark, tiny, "yellow"),
        root=scratch_dir, select=["dim_zones"], is_test_run=False,
    )
    assert set(out) == {"taxi_zone_lookup", "dim_zones"}
    assert spark.table("dim_zones").count() == 265
    assert spark.table("taxi_zone_lookup").count() == 265


def test_table_comments(spark, tiny, scratch_dir):
    from meterline import tables

    M.build_models(
        spark, tables.zones(spark, tiny), tables.trips(spark, tiny, "fhv"),
        tables.trips(spark, tiny, "green"), tables.trips(spark, tiny, "yellow"),
        root=scratch_dir, select=["dim_zones"],
    )
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE dim_zones").collect()}
    assert described["borough"].startswith("Borough")
    extended = spark.sql("DESCRIBE TABLE EXTENDED dim_zones").collect()
    assert any(r.col_name == "Comment" and "Zone dimension" in r.data_type for r in extended)


def test_capped_rows_are_staged_rows(spark, small):
    from collections import Counter

    capped = Counter(tuple(r) for r in M.run_limit_test_run(spark, small).collect())
    staged = Counter(tuple(r) for r in M.run_stg_fhv_trips(spark, small).collect())
    assert sum(capped.values()) == 100
    assert all(staged[k] >= n for k, n in capped.items())


def test_fact_carries_descriptions(spark, tiny):
    M.run_fact_trips(spark, tiny)
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE fact_trips").collect()}
    assert described["service_type"] == "Green or Yellow."


def test_unknown_model_builds_nothing(spark, tiny):
    with pytest.raises(ValueError):
        M.build_chosen_model(spark, tiny, "no_such_model")


def test_chosen_model_matches_sql(spark, small):
    assert_same_rows(rows_of(M.run_build_chosen_model(spark, small)), sql_rows(small, M.BUILD_CHOSEN_MODEL_SQL))


def test_lasting_view_shows_new_rows_to_other_sessions(spark, tiny, scratch_dir):
    from meterline import tables
    from meterline.sinks.tables import write_table

    fhv = tables.trips(spark, tiny, "fhv")
    write_table(fhv.limit(0), "view_source", scratch_dir)
    M.create_staged_fhv_view(spark, "view_source", "staged_view", is_test_run=False)
    assert spark.sql("SELECT * FROM staged_view").count() == 0
    fhv.write.insertInto("view_source")
    expected = sql_rows(tiny, M.STG_FHV_TRIPS_SQL)
    assert_same_rows(rows_of(spark.sql("SELECT * FROM staged_view")), expected)
    assert_same_rows(rows_of(spark.newSession().sql("SELECT * FROM staged_view")), expected)
