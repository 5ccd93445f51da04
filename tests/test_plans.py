"""Physical plan checks: filters reach the scan, no Cartesian products or
nested-loop joins, and Python runs only where a name is scored."""

from __future__ import annotations

import contextlib
import io

from quartermart.plans import discounts, hierarchy


PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                    "PythonRDD")


def runs_python(plan: str) -> bool:
    return any(op in plan for op in PYTHON_OPERATORS)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_pushes_window_and_stays_in_the_jvm(spark, tiny_dir):
    plan = plan_text(discounts.partner_discount_depth_last_period(spark, tiny_dir))
    assert "GreaterThanOrEqual(transaction_ts,2018-08-01T00:00)" in plan
    assert "LessThan(transaction_ts,2018-11-01T00:00)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not runs_python(plan)


def test_not_in_avoids_nested_loops(spark, tiny_dir):
    plan = plan_text(hierarchy.sales_hierarchy(spark, tiny_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
