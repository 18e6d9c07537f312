"""Sources and sinks on small hand-written files: strictness, round trips, reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from meterline.sources import catalog
# A made-up FHV delivery line used throughout these tests.
GOOD = "B00001,2019-01-01 10:00:00,2019-01-01 10:20:00,1,2,,B00001"


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_external_glob_sees_new_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ext")
    t = dt.datetime(2019, 1, 1)
    schema = "x long, ts timestamp_ntz"
    spark.createDataFrame([(1, t)], schema).coalesce(1).write.parquet(os.path.join(folder, "a"))
    catalog.register_external(spark, "ext_t", "parquet", os.path.join(folder, "a"),
                              glob_filter="part-*.parquet")
    assert catalog.read_table(spark, "ext_t").count() == 1
    spark.createDataFrame([(2, t)], schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, "a"))
    assert catalog.read_table(spark, "ext_t").count() == 2
    catalog.register_external(spark, "ext_none", "parquet", os.path.join(folder, "a"),
                              schema=spark.createDataFrame([], schema).schema, glob_filter="nothing-*.parquet")
    assert catalog.read_table(spark, "ext_none").count() == 0


def test_one_table_over_separate_locations(spark, scratch_dir):
    from meterline.schemas import STATIONS
    from meterline.sources.catalog import register_locations

    folders = [os.path.join(scratch_dir, name) for name in ("one", "two feeds", "none")]
    for i, folder in enumerate(folders):
        os.makedirs(folder)
        if i < 2:
            for name in ("a_1.csv", "b_1.csv"):
                with open(os.path.join(folder, name), "w") as out:
                    out.write(f"station_id,name\n{i},{name}\n")
    places = [f"{folders[0]}/a_*.csv", f"{folders[1]}/b_*.csv", f"{folders[2]}/*.csv"]
    register_locations(spark, "stations_everywhere", "csv", places, STATIONS)
    rows = spark.sql("SELECT * FROM stations_everywhere")
    assert rows.schema == STATIONS and {tuple(r) for r in rows.collect()} == {(0, "a_1.csv"), (1, "b_1.csv")}
    with open(os.path.join(folders[2], "late.csv"), "w") as out:
        out.write("station_id,name\n2,late\n")
    assert spark.sql("SELECT * FROM stations_everywhere").count() == 3
    assert spark.newSession().table("stations_everywhere").count() == 3
