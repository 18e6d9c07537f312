"""Table layouts: same answers, pruned scans, ordered files, safe replacement."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparisons import assert_same_rows, plan_text, rows_of, sql_rows
from meterline.plans import layout as L
from meterline.plans import questions as Q
from meterline.session import LISTING_TASKS
from meterline.sinks.tables import write_table
from meterline.sources.catalog import register_pattern

CASES = [
    (L.run_ctas_plain, L.CTAS_PLAIN_SQL),
    (L.run_ctas_partitioned, L.CTAS_PARTITIONED_SQL),
    (L.run_ctas_partitioned_clustered, L.CTAS_PARTITIONED_CLUSTERED_SQL),
    (L.run_ctas_partitioned_by_key, L.CTAS_PLAIN_SQL),
    (L.run_ctas_clustered_only, L.CTAS_CLUSTERED_ONLY_SQL),
    (L.run_materialize_view, L.MATERIALIZE_VIEW_SQL),
    (L.run_partition_stats, L.PARTITION_STATS_SQL),
    (L.run_fhv_clustered_base_lookup, L.FHV_CLUSTERED_BASE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


def _files(table_name, spark):
    loc = L._location(spark, table_name)
    path = loc[len("file:"):] if loc.startswith("file:") else loc
    out = []
    for dirpath, _, names in os.walk(path):
        out += [os.path.join(dirpath, n) for n in names if n.endswith(".parquet")]
    return out


def test_day_filter_prunes_partitions(spark, small):
    table = L.run_ctas_partitioned(spark, small)
    q = Q.trips_for_bases(table, "2019-01-01", "2019-01-03", Q.HOT_BASES, day_column="pickup_day")
    plan = plan_text(q)
    assert "PartitionFilters" in plan and "pickup_day" in plan.split("PartitionFilters")[1].split("\n")[0]
    plain = Q.trips_for_bases(spark.read.parquet(f"{small}/fhv_trips.parquet"), "2019-01-01", "2019-01-03", Q.HOT_BASES)
    assert q.first().trips == plain.first().trips
    assert L.files_opened(spark, L._location(spark, "fhv_trips_by_day"), "pickup_day",
                          "2019-01-01", "2019-01-03").count() < len(_files("fhv_trips_by_day", spark))


def test_same_vendors_on_partitioned_table(spark, small):
    L.run_partition_stats(spark, small)
    part = spark.table("yellow_trips_partitioned")
    a = Q.active_vendors(part, "2019-06-01", "2019-06-30", day_column="pickup_day")
    b = Q.run_vendors_in_period(spark, small)
    assert sorted(rows_of(a), key=str) == sorted(rows_of(b), key=str)


def test_clustered_files_are_ordered(spark, small):
    L.run_ctas_partitioned_clustered(spark, small)
    for path in _files("yellow_trips_clustered", spark):
        vendors = pq.read_table(path, columns=["VendorID"])["VendorID"].to_pylist()
        non_null = [v for v in vendors if v is not None]
        assert non_null == sorted(non_null)
        first_value = next((i for i, v in enumerate(vendors) if v is not None), len(vendors))
        assert all(v is None for v in vendors[:first_value])
        assert all(v is not None for v in vendors[first_value:])


def test_range_clustered_files_do_not_overlap(spark, small):
    L.run_ctas_clustered_only(spark, small)
    ranges = []
    for path in _files("green_trips_clustered", spark):
        t = pq.read_table(path, columns=["PULocationID", "DOLocationID"]).to_pylist()
        keys = [(r["PULocationID"] if r["PULocationID"] is not None else -1,
                 r["DOLocationID"] if r["DOLocationID"] is not None else -1) for r in t]
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_base_partitions_keep_exact_text(spark, small):
    table = L.run_ctas_partitioned_by_key(spark, small)
    got = {r[0] for r in table.select("dispatching_base_num").distinct().collect()}
    want = {r[0] for r in sql_rows(small, "SELECT DISTINCT dispatching_base_num FROM fhv_trips")}
    assert got == want
    one = table.filter(F.col("dispatching_base_num") == "B02617")
    files = one.inputFiles()
    assert files and all("marked_base=_B02617/" in file for file in files)


def test_base_partitions_tell_empty_from_missing(spark, small, scratch_dir):
    bases = ["", None, "B1", "b1", "B1 ", " ", "_", "a/b=%"]
    trips = spark.read.parquet(f"{small}/fhv_trips.parquet").limit(1).drop("dispatching_base_num")
    named = spark.createDataFrame([(base,) for base in bases], "dispatching_base_num string")
    named.join(trips).write.parquet(f"{scratch_dir}/fhv_trips.parquet")
    table = L.run_ctas_partitioned_by_key(spark, scratch_dir)
    got = [r[0] for r in table.select("dispatching_base_num").collect()]
    assert sorted(got, key=repr) == sorted(bases, key=repr)
    assert table.filter("dispatching_base_num = ''").count() == 1


def test_failed_rebuild_keeps_old_table(spark, small, scratch_dir):
    old = spark.createDataFrame([(1,), (2,)], "x long")
    write_table(old, "keep_me", scratch_dir)
    bad = spark.range(5).select(F.expr("assert_true(id < 3)").alias("x"))
    with pytest.raises(Exception):
        write_table(bad, "keep_me", scratch_dir)
    assert sorted(r.x for r in spark.table("keep_me").collect()) == [1, 2]
    again = write_table(spark.table("keep_me").select((F.col("x") * 10).alias("x")), "keep_me", scratch_dir)
    assert sorted(r.x for r in again.collect()) == [10, 20]


def test_view_sees_new_rows(spark, scratch_dir):
    from meterline.sinks.tables import materialize
    from meterline.sources.catalog import read_table

    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame([(1,), (0,)], "SR_Flag long").write.parquet(src)
    view = materialize(spark.read.parquet(src).filter("SR_Flag = 1"), "flagged", "view")
    assert view.count() == 1
    spark.createDataFrame([(1,)], "SR_Flag long").write.mode("append").parquet(src)
    assert read_table(spark, "flagged").count() == 2


def test_layout_report_laws(spark, small):
    rows = {r.layout: r for r in L.run_layout_scan_report(spark, small).collect()}
    assert rows["plain"].trips == rows["partitioned"].trips == rows["clustered"].trips
    assert rows["partitioned"].files_read < rows["plain"].files_read or rows["plain"].files_read == 1
    assert rows["partitioned"].bytes_read <= rows["plain"].bytes_read
    assert rows["clustered"].rows_scanned <= rows["partitioned"].rows_scanned
    expected = sql_rows(small, Q.VENDOR_TRIP_COUNT_SQL)[0][0]
    assert rows["plain"].trips == expected


def test_materialized_table_comments(spark, small):
    L.run_materialize_table(spark, small)
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE dim_zones").collect()}
    assert described["zone"] == "Zone name as delivered."


def test_copies_of_one_row_spread_over_write_tasks(spark, scratch_dir):
    from meterline.sinks.tables import layout

    same = spark.range(4000).repartition(8).selectExpr("7 AS k", "'x' AS v")
    parts = layout(same, ["k"], num_partitions=8).rdd.glom().map(len).collect()
    assert sum(parts) == 4000 and max(parts) < 4000


def test_null_pickups_stay_and_report_as_null_partition(spark, scratch_dir):
    rows = [(1, dt.datetime(2019, 6, 1, 8)), (2, None), (1, dt.datetime(2019, 6, 1, 9)), (2, dt.datetime(2019, 6, 2))]
    df = spark.createDataFrame(rows, "VendorID long, tpep_pickup_datetime timestamp_ntz")
    table = L.yellow_by_day(df, "null_days", scratch_dir)
    assert table.count() == 4
    stats = [tuple(r) for r in L.partition_stats(table, "null_days", "pickup_day").collect()]
    assert stats[0] == ("null_days", "20190601", 2)
    assert sorted(stats[1:]) == [("null_days", "20190602", 1), ("null_days", "__NULL__", 1)]


def test_pattern_view_shows_later_files_in_plain_sql(spark, scratch_dir):
    spark.range(2).coalesce(1).write.parquet(f"{scratch_dir}/in a/n_1.parquet")
    register_pattern(spark, "numbers_by_pattern", f"{scratch_dir}/in a/n_*.parquet", condition="id > 0")
    assert spark.sql("SELECT * FROM numbers_by_pattern").count() == 1
    spark.range(5).write.parquet(f"{scratch_dir}/in a/n_2.parquet")
    spark.range(5).write.parquet(f"{scratch_dir}/in a/other.parquet")
    assert spark.sql("SELECT * FROM numbers_by_pattern").count() == 5


def test_row_groups_grow_with_the_table(spark):
    trips = spark.range(100_000).selectExpr("TIMESTAMP_NTZ '2020-01-01 08:00:00' AS tpep_pickup_datetime")
    assert L.row_group_bytes(trips.limit(100)) == L.LEAST_ROW_GROUP_BYTES
    assert L.row_group_bytes(trips) > 100 * L.LEAST_ROW_GROUP_BYTES


def test_day_folders_are_listed_in_few_tasks(spark, scratch_dir):
    days = spark.range(2 * LISTING_TASKS).selectExpr(
        "id % 2 AS VendorID", "TIMESTAMP_NTZ '2020-01-01 08:00:00' + make_interval(0, 0, 0, int(id)) AS tpep_pickup_datetime"
    )
    copy = (L.yellow_by_day(days, "many_days", scratch_dir), L._location(spark, "many_days"), "pickup_day")
    context = spark.sparkContext
    context.setJobGroup("folders", "a copy with many days")
    try:
        row = L.compare_layouts(spark, {"partitioned": copy}, 1, "2020-01-01", "2020-12-31").first()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert (row.trips, row.files_read) == (LISTING_TASKS, 2 * LISTING_TASKS)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("folders") for s in status.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(status.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= LISTING_TASKS
