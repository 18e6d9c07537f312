"""Streams over small hand-made deliveries: each file once, restarts, late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from meterline.schemas import YELLOW, with_source_file
from meterline.streaming.catch_up import catch_up, read_loaded_lines, read_manifest
from meterline.streaming.hourly import hourly_counts, stream_hourly_pickups

HEADER = "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag,Affiliated_base_number"


def _deliver(root: str, rel: str, lines: list[str], landed: dt.datetime) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_catch_up_loads_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, lake, checkpoint = (os.path.join(base, n) for n in ("landing", "lake", "checkpoint"))
    # Made-up delivery lines for the test.
    row = "B00001,2019-01-01 10:00:00,2019-01-01 10:20:00,1,2,,B00001"
    _deliver(landing, "feed_000/fhv_tripdata_2019-01.csv", [HEADER, row, row, ""], dt.datetime(2019, 2, 3, 4, 5, 6))
    _deliver(landing, "feed_000/fhv_tripdata_2019-02.csv", [HEADER, row], dt.datetime(2019, 3, 3, 4, 5, 6))
    first = {r.file_path: r for r in catch_up(spark, landing, lake, checkpoint, max_files_per_trigger=1).collect()}
    assert {k: v.n_rows for k, v in first.items()} == {
        "feed_000/fhv_tripdata_2019-01.csv": 2, "feed_000/fhv_tripdata_2019-02.csv": 1}
    # A later delivery under the same name (different content) and a new month.
    _deliver(landing, "feed_000/fhv_tripdata_2019-01.csv", [HEADER, row], dt.datetime(2019, 4, 1))
    _deliver(landing, "feed_000/fhv_tripdata_2019-03.csv", [HEADER, row, row, row], dt.datetime(2019, 4, 2))
    catch_up(spark, landing, lake, checkpoint, compact_every=1)
    assert os.path.isdir(os.path.join(lake, "_manifest", "fhv", "_snapshots"))
    final = {r.file_path: r for r in catch_up(spark, landing, lake, checkpoint).collect()}
    assert {k: v.n_rows for k, v in final.items()} == {
        "feed_000/fhv_tripdata_2019-01.csv": 2, "feed_000/fhv_tripdata_2019-02.csv": 1,
        "feed_000/fhv_tripdata_2019-03.csv": 3}
    assert final["feed_000/fhv_tripdata_2019-01.csv"].landed_at == dt.datetime(2019, 2, 3, 4, 5, 6)
    lines = read_loaded_lines(spark, lake)
    assert lines.count() == 6
    assert lines.groupBy("file_path", "line_number").count().filter("count > 1").count() == 0
    months = {(r.file_path, r.source_month) for r in lines.select("file_path", "source_month").distinct().collect()}
    assert ("feed_000/fhv_tripdata_2019-03.csv", "2019-03") in months
    assert lines.filter(F.col("line").endswith("\r")).count() == 0


def test_many_small_files_load_in_one_batch(spark, scratch_dir):
    landing, lake, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "lake", "checkpoint"))
    # Made-up delivery lines for the test.
    row = "B00001,2019-01-01 10:00:00,2019-01-01 10:20:00,1,2,,B00001"
    for feed in range(8):
        _deliver(landing, f"feed_{feed}/fhv_tripdata_2019-01.csv", [HEADER, *[row] * feed], dt.datetime(2019, 2, 3))
    loaded = {r.file_path: r.n_rows for r in catch_up(spark, landing, lake, checkpoint).collect()}
    assert loaded == {f"feed_{feed}/fhv_tripdata_2019-01.csv": feed for feed in range(8)}
    assert read_manifest(spark, lake, "fhv").select("batch_id").distinct().count() == 1


def test_hourly_stream_updates_earlier_hours(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, checkpoint = (os.path.join(base, n) for n in ("source", "out", "checkpoint"))
    schema = with_source_file(YELLOW)
    names = schema.names

    def trips(rows):
        full = []
        for zone, ts in rows:
            values = {n: None for n in names}
            values.update(PULocationID=zone, tpep_pickup_datetime=ts, source_file="yellow_tripdata_2019-01.csv")
            full.append(tuple(values[n] for n in names))
        return spark.createDataFrame(full, schema)

    t = dt.datetime(2019, 1, 1, 10, 15)
    waves = [
        [(1, t), (1, t + dt.timedelta(minutes=30)), (None, t)],
        [(1, t + dt.timedelta(hours=1)), (2, None)],
        [(1, t + dt.timedelta(minutes=5))],  # late: updates the 10:00 hour again
    ]
    seen = []
    for i, wave in enumerate(waves):
        trips(wave).coalesce(1).write.parquet(os.path.join(source, f"wave={i}"))
        seen += wave
        got = stream_hourly_pickups(spark, source + "/*", schema, out, checkpoint, compact_every=1)
    expected = hourly_counts(trips(seen))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert {(r.PULocationID, r.hour_start): r.trips for r in got.collect()}[(1, dt.datetime(2019, 1, 1, 10))] == 3


def test_compaction_keeps_the_answer(spark):
    from meterline.streaming.hourly import compact_counts, current_counts

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(base, "out")
    assert current_counts(spark, out).count() == 0 and compact_counts(spark, out) == -1
    t = dt.datetime(2019, 1, 1, 10)
    schema = "PULocationID long, hour_start timestamp_ntz, trips long"
    spark.createDataFrame([(1, t, 2), (2, t, 1)], schema).write.parquet(f"{out}/batch_id=0")
    spark.createDataFrame([(1, t, 5)], schema).write.parquet(f"{out}/batch_id=1")
    before = sorted(map(tuple, current_counts(spark, out).collect()), key=str)
    assert compact_counts(spark, out) == 1
    spark.createDataFrame([(2, t, 4)], schema).write.parquet(f"{out}/batch_id=2")
    after = sorted(map(tuple, current_counts(spark, out).collect()), key=str)
    assert before == [(1, t, 5), (2, t, 1)]
    assert after == [(1, t, 5), (2, t, 4)]
    assert compact_counts(spark, out) == 2
    assert sorted(map(tuple, current_counts(spark, out).collect()), key=str) == after
