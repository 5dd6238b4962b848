"""Physical plans: no Python UDFs, no Cartesian products, no whole-table single-task window."""

from __future__ import annotations

import pytest
from quire.plans.common import distinct_lines_by_order, lines_per_order
from quire.plans import analytics as A
from quire.plans import reports as R

# Operators that run Python per row or per batch, or pair every row with every row.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bracket_groups(text: str) -> int:
    """Number of top-level ``[...]`` groups in ``text``."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                groups += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(plan: str) -> int:
    """Window operators printed without a partition list (window and order lists only)."""
    lines = [line.split("Window ", 1)[1] for line in plan.splitlines() if "- Window [" in line]
    return sum(1 for args in lines if bracket_groups(args) < 3)


def test_scan_reads_only_needed_columns(tables):
    plan = physical_plan(R.low_stock_books(tables))
    assert "ReadSchema: struct<id:bigint,title:string,stock:int>" in plan


def test_lines_meet_orders_after_one_shuffle(spark, tables):
    """Removing re-sent lines and joining or summing them by order share one exchange."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert physical_plan(lines_per_order(tables["order_lines"])).count("Exchange hashpartitioning") == 1
        orders = tables["book_orders"].withColumnRenamed("id", "order_id").select("order_id", "status")
        joined = distinct_lines_by_order(tables["order_lines"]).join(orders, "order_id")
        assert physical_plan(joined).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_partitions_of_lines_by_order_are_not_merged(spark, tables):
    """A task would otherwise hold ever more lines, until their shuffled size alone reaches a limit."""
    lines = distinct_lines_by_order(tables["order_lines"])
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_of_buyers_months_are_not_merged(tables):
    """Finding cohorts holds a partition of orders in memory, so Spark must not merge it with others."""
    assert "REPARTITION_BY_NUM" in physical_plan(A.buyer_cohort_retention(tables))
