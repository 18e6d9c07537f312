"""Loading delivered files that are clean, empty, quoted or oddly named. All input is made up."""

from __future__ import annotations

import os

from comparisons import plan_text

GOOD = "B00001,2019-01-02 03:04:05,2019-01-02 03:30:00,12.0,,1,B00001"


def test_a_lookup_that_outgrows_the_limit_is_not_broadcast(spark, scratch_dir):
    from meterline.operators.relational import bounded_broadcast

    path, big = f"{scratch_dir}/lookup", spark.range(10)
    for rows, marked in ((5, True), (50, False)):
        spark.range(rows).write.mode("append").parquet(path)
        side = bounded_broadcast(spark.read.parquet(path), max_rows=20)
        assert ("ResolvedHint" in side._jdf.queryExecution().analyzed().toString()) == marked
        assert plan_text(big.join(side, "id"))
