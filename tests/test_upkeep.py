"""Tables kept up to date over many deliveries: versions, refresh, recovery, periods, ids."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from comparisons import assert_same_rows, rows_of, sql_rows
from meterline import tables
from meterline.operators.reconcile import reconcile
from meterline.plans import base_periods, demand, refresh
from meterline.session import run_folder
from meterline.sinks import interleaved
from meterline.sinks.versions import VersionedFiles


# --- versioned files ------------------------------------------------------------------------

@pytest.fixture()
def versions(spark):
    rows = spark.createDataFrame([(i, ["a/b", "", None, "2019-06"][i % 4]) for i in range(40)], "n int, month string")
    table = VersionedFiles(spark, run_folder(spark, "versions"), rows.schema, "month")
    for part in range(3):
        table.add(rows.where(F.col("n") % 3 == part))
    return table, rows


def test_replacing_a_group_leaves_other_files_alone(spark, versions):
    table, rows = versions
    assert_same_rows(rows_of(table.read()), rows_of(rows))
    before = {r.path for r in table.files().where("group_value <> ''").collect()}
    gone = spark.createDataFrame([(None,), ("",)], "month string")
    table.replace(spark.createDataFrame([(7, None)], rows.schema), gone)
    left = [r for r in rows_of(rows) if r[1]] + [(7, None)]
    assert_same_rows(rows_of(table.read()), left)
    assert {r.path for r in table.files().where("group_value <> ''").collect()} == before


def test_compaction_is_all_or_nothing_and_done_once(spark, versions, monkeypatch):
    table, rows = versions
    n_files, version = table.files().count(), table.version()

    def stop(*_):
        raise RuntimeError("stopped before the new list was written")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.compact()
    assert table.version() == version and table.files().count() == n_files
    assert_same_rows(rows_of(table.read()), rows_of(rows))

    report = {r.group_value: (r.files_before, r.files_after) for r in table.compact().collect()}
    assert set(report) == {"a/b", "", None, "2019-06"} and all(b > a == 1 for b, a in report.values())
    assert_same_rows(rows_of(table.read()), rows_of(rows))
    version = table.version()
    table.compact()
    assert table.version() == version
    table.add(rows.limit(5))
    assert table.read().count() == 45


def test_each_merged_file_is_written_by_a_task_of_its_own(spark):
    rows = spark.range(60).selectExpr("id", "concat('month ', id % 12) AS month")
    table = VersionedFiles(spark, run_folder(spark, "versions"), rows.schema, "month")
    for _ in range(2):
        table.add(rows)
    table.compact()
    tasks = {r.path.rsplit("/", 1)[1].split("-")[1] for r in table.files().collect()}
    assert len(tasks) == 12
    assert_same_rows(rows_of(table.read()), rows_of(rows) * 2)


def test_rows_are_not_sorted_before_they_are_written(spark, monkeypatch):
    name = f"by_month_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (id LONG, month STRING) USING parquet PARTITIONED BY (month)")
    rows = spark.range(40).selectExpr("id", "string(id % 2) AS month")
    table, plans, write = VersionedFiles(spark, run_folder(spark, "versions"), rows.schema, "month"), [], DataFrameWriter.parquet

    def planned(writer, path, *args, **options):
        if "/data/" in path:
            plans.append(spark.sql(f"EXPLAIN INSERT INTO {name} SELECT id, string(id % 2) FROM range(40)").first()[0])
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    table.add(rows)
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert_same_rows(rows_of(table.read()), rows_of(rows))


def test_table_without_rows(spark):
    table = VersionedFiles(spark, run_folder(spark, "versions"), spark.range(0).schema, "id")
    assert table.read().count() == 0 and table.compact().count() == 0
    table.add(spark.range(0))
    assert table.read().count() == 0


def test_refresh_replaces_only_delivered_files(spark, small):
    zones = tables.zones(spark, small)
    green, yellow = (tables.trips(spark, small, s).where("source_file LIKE '%2019-0%'") for s in ("green", "yellow"))
    fact = refresh.open_trip_fact(spark, run_folder(spark, "fact"))
    refresh.refresh_trip_fact(fact, green, yellow, zones)
    before, rows = {r.path for r in fact.files().collect()}, Counter(rows_of(refresh.read_trip_fact(fact)))
    again = "yellow_tripdata_2019-06.csv"
    refresh.refresh_trip_fact(fact, green.limit(0), yellow.where(F.col("source_file") == again), zones)
    assert Counter(rows_of(refresh.read_trip_fact(fact))) == rows
    kept = {r.path for r in fact.files().collect() if r.group_value != again}
    assert kept and kept <= before


# --- delivered lines --------------------------------------------------------------------------

HEADER = "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag,Affiliated_base_number"


# --- databases -----------------------------------------------------------------------------------


# --- periods, ids, layout, demand ------------------------------------------------------------------

def test_only_delivered_months_are_summarised_again(spark):
    def trips(*rows):
        return spark.createDataFrame(rows, "dispatching_base_num string, source_file string")

    periods = base_periods.BasePeriods(spark, run_folder(spark, "periods"))
    periods.update(trips(("A", "fhv_2019-01.csv"), (None, "fhv_2019-01.csv"), ("B", "fhv_2019-02.csv")))
    periods.update(trips(("A", "fhv_2019-02.csv"), ("C", "fhv_2019-02.csv"), ("C", "fhv_2019-02.csv")))
    assert sorted(rows_of(periods.periods())) == [
        ("2019-01", "2019-01", 2, 1), ("2019-01", "2019-02", 5, 2), ("2019-02", "2019-02", 3, 2),
    ]


def test_each_of_several_keys_skips_files(spark, small):
    table = interleaved.run_cluster_by_several_keys(spark, small)
    rows = [r.asDict() for r in table.collect()]
    assert_same_rows([tuple(r.values())[:-1] for r in rows], rows_of(tables.trips(spark, small, "fhv")))
    files = {r["data_file"] for r in rows}
    assert len(files) >= 32
    for key in ("pickup_datetime", "dispatching_base_num", "PULocationID"):
        held = {}
        for r in rows:
            if r[key] is not None:
                held.setdefault(r["data_file"], []).append(r[key])
        ends = [(min(values), max(values)) for values in held.values()]
        counts = Counter(r[key] for r in rows if r[key] is not None)
        read = sum(n * sum(low <= value <= high for low, high in ends) for value, n in counts.items())
        assert read <= 2 / 3 * len(files) * sum(counts.values())


def test_forecast_covers_every_zone_and_hour(spark, small):
    rows = demand.run_forecast_zone_demand(spark, small).collect()
    assert len({(r.locationid, r.hour_start) for r in rows}) == len(rows) == 265 * 744
    assert all(r.forecast >= 0 for r in rows)
    plain = dict(sql_rows(small, """
        SELECT (PULocationID, hour(tpep_pickup_datetime))::VARCHAR, count(*) / 700 FROM yellow_trips
        WHERE tpep_pickup_datetime >= '2019-01-01' AND tpep_pickup_datetime < '2020-12-01' GROUP BY ALL"""))
    means = [plain.get(f"({r.locationid}, {r.hour_start.hour})", 0) for r in rows]
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= 1.1 * sum((m - r.actual) ** 2 for m, r in zip(means, rows))


def test_reconciling_counts_copies(spark):
    def rows(*values):
        return spark.createDataFrame(values, "month string, n int")

    report = reconcile(
        rows(("a", 1), ("a", 1), ("a", None), ("b", 2), (None, 3)), rows(("a", 1), ("a", None), ("a", 5), ("c", 1), (None, 3)),
        "month", run_folder(spark, "differences"),
    )
    assert_same_rows(rows_of(report), [
        ("a", 3, 3, 1, 1, "differs"), ("b", 1, 0, 1, 0, "differs"), ("c", 0, 1, 0, 1, "differs"), (None, 1, 1, 0, 0, "same"),
    ])
