"""Plan shapes that the metrics rely on to scale."""

from __future__ import annotations

import re

import pytest

from mrrkit.plans import loads, metrics
from mrrkit.sources import sinks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mrr_bridge_joins_nothing_but_the_one_row_statistic(spark, small_dir):
    plan = _plan(metrics.mrr_movements(spark, small_dir))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "ShuffledHashJoin" not in plan
    assert plan.count("BroadcastNestedLoopJoin") == 1


def test_metrics_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(metrics.mrr(spark, small_dir))
    assert "ReadSchema: struct<revenue_date:date,amount:decimal(10,2)>" in plan


@pytest.mark.parametrize("name", ["early_vs_lifetime_value", "cohort_revenue_retention", "retention_by_plan"])
def test_customer_months_stay_dealt_over_all_partitions(spark, small_dir, name):
    assert "REPARTITION_BY_NUM" in _plan(getattr(metrics, name)(spark, small_dir))


@pytest.mark.parametrize("name", ["customer_month_revenue", "cohort_revenue_retention", "retention_by_plan"])
def test_joined_customer_months_are_not_grouped_by_customer_again(spark, small_dir, name):
    plan = _plan(getattr(metrics, name)(spark, small_dir))
    assert "Aggregate(keys=[customer_id#" in plan
    assert not re.search(r"Aggregate\(keys=\[customer_id#\d+L?, [^\]]*cohort_month", plan)


def test_plan_retention_joins_customers_to_their_months_once(spark, small_dir):
    plan = _plan(metrics.retention_by_plan(spark, small_dir))
    assert len(re.findall(r"Join \[customer_id", plan)) == 1


def _ledger_reads(df) -> int:
    """Scans of the ledger, with joins that shuffle as those of large tables do."""
    return sum("FileScan" in line and "fact_revenue" in line for line in _plan(df).splitlines())


@pytest.fixture
def written(spark, monkeypatch):
    """Ledger reads of every table that a job writes on its way."""
    reads, write = [], sinks.write_table
    def count(df, *args, **options):
        reads.append(_ledger_reads(df))
        write(df, *args, **options)
    monkeypatch.setattr(sinks, "write_table", count)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield reads
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["customer_value_segments", "segment_profile", "segment_plan_mix", "segment_ltv_curve",
                                  "segment_early_revenue", "cohort_revenue_retention", "early_value_forecast",
                                  "mrr_change_by_cause", "plan_change_outcomes"])
def test_metrics_read_the_ledger_once(spark, small_dir, written, name):
    final = _ledger_reads(getattr(metrics, name)(spark, small_dir))
    assert sum(written) + final == 1


def test_refresh_reads_the_ledger_once(spark, small_dir, written):
    loads.metrics_refresh(spark, small_dir)
    assert len(written) == 6 and sum(written) == 1
