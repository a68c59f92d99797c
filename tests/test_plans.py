"""Plan shape of the read-only jobs: no Python UDFs, no cartesian products or
nested-loop joins, no window without a partition key (which would pull all rows into
one task)."""

import inspect
import json

import pytest

from ledgerlens import jobs

PURE = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
              and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
              and name not in {"request_outcome_summary", "trade_flows", "moderation_risk_scores"})

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def unpartitioned_windows(df) -> int:
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n.get("class", "").endswith("WindowExec") and not n.get("partitionSpec"))


@pytest.mark.parametrize("name", PURE)
def test_plan_shape(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plan contains {bad}"
    assert unpartitioned_windows(getattr(jobs, name)(spark, sf001)) == 0, f"{name} has an unpartitioned window"
