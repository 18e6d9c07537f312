"""The command line runs jobs and loads and writes their results."""

from __future__ import annotations

import os

import pytest

from meterline.__main__ import jobs, main


def test_every_job_is_reachable():
    names = jobs()
    assert {"trips_on_day", "fact_trips", "layout_scan_report", "zone_trip_share"} <= set(names)


def test_run_writes_the_result(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "tips")
    result = main(["run", "largest_tip_by_day", "--tables", small, "--output", out], spark=spark)
    assert spark.read.parquet(out).count() == result.count() > 0
    with pytest.raises(Exception):
        main(["run", "largest_tip_by_day", "--tables", small, "--output", out], spark=spark)


def test_unknown_job_is_refused(spark, small):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--tables", small], spark=spark)


def test_backfill_from_the_command_line(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    # A made-up monthly file for the test.
    with open(os.path.join(src, "fhv_tripdata_2019-01.csv"), "w") as fh:
        fh.write("dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,"
                 "SR_Flag,Affiliated_base_number\nB00001,2019-01-01 10:00:00,2019-01-01 10:20:00,1,2,,B00001\n")
    result = main(["backfill", "--src", src, "--lake", os.path.join(scratch_dir, "lake"),
                   "--dataset", "fhv", "--first", "2019-01", "--last", "2019-12", "--show", "5"], spark=spark)
    assert [tuple(r) for r in result.collect()] == [("2019-01", 1)]


def test_audit_and_zone_ingest_from_the_command_line(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing", "feed_000")
    os.makedirs(landing)
    # Made-up deliveries for the test: one clean month and one with a corrupted time.
    header = "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag,Affiliated_base_number"
    with open(os.path.join(landing, "fhv_tripdata_2019-01.csv"), "w") as fh:
        fh.write(header + "\nB00001,2019-01-01 10:00:00,2019-01-01 10:20:00,1,2,,B00001\n")
    with open(os.path.join(landing, "fhv_tripdata_2019-02.csv"), "w") as fh:
        fh.write(header + "\nB00001,2019-02-30 10:00:00,2019-02-01 10:20:00,1,2,,B00001\n")
    report = main(["audit", "--landing", os.path.dirname(landing), "--lake", os.path.join(scratch_dir, "lake"),
                   "--first", "2019-01", "--last", "2019-03"], spark=spark)
    assert {r.source_month: r.status for r in report.collect()} == {
        "2019-01": "loaded", "2019-02": "failed", "2019-03": "missing"}
    zones = os.path.join(scratch_dir, "zones.txt")
    with open(zones, "w") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n1,A,B,C\n")
    with pytest.raises(ValueError):
        main(["ingest-zones", "--csv", zones, "--lake", os.path.join(scratch_dir, "zl"), "--table", "z"], spark=spark)


def test_build_one_model_as_a_test_run(spark, small):
    built = main(["build", "fact_fhv_trips", "--tables", small], spark=spark)
    rows = {r.model: r.n_rows for r in built.collect()}
    assert set(rows) == {"taxi_zone_lookup", "stg_fhv_trips", "dim_zones", "fact_fhv_trips"}
    assert rows["stg_fhv_trips"] == 100
