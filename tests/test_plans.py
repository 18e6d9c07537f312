"""Plan shapes of every job: no row-copying aggregation, no cartesian or
nested-loop join, and zone joins never shuffle the trips."""

from __future__ import annotations

import pytest

from comparisons import plan_text
from meterline.__main__ import jobs

UNWANTED = ["Expand", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin", "SortAggregate"]
# Jobs that write several table copies before answering; their plans are
# checked through the jobs that build each copy.
SKIPPED = {"layout_scan_report"}


@pytest.mark.parametrize("name", sorted(set(jobs()) - SKIPPED))
def test_plan_has_no_unwanted_operators(spark, tiny, name):
    plan = plan_text(jobs()[name](spark, tiny))
    assert not [op for op in UNWANTED if op in plan], plan
