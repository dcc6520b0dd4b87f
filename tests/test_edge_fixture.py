"""Worked answers on the eight-customer fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

import fixtures
from mrrkit.operators import activation, cohorts, grain, quality, revenue, segments
from mrrkit.sources.tables import (CUSTOMERS_SCHEMA, REVENUE_SCHEMA,
                                   normalize_revenue_month)


@pytest.fixture(scope="module")
def c(spark):
    return fixtures.customers(spark)


@pytest.fixture(scope="module")
def raw(spark):
    return fixtures.revenue_raw(spark)


@pytest.fixture(scope="module")
def r(raw):
    return normalize_revenue_month(raw)


@pytest.fixture(scope="module")
def s(spark):
    return fixtures.subscriptions(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0] if len(rows[0]) == 1 else rows[0]


def month(m):
    return dt.date(2024, m, 1)


def test_audits(c, raw):
    assert one(quality.missing_signup_count(c)) == 1
    assert one(quality.missing_amount_count(raw)) == 1
    assert one(quality.orphan_revenue_count(raw, c)) == 1


def test_activation(c, r, s):
    assert one(activation.total_customers(c)) == 8
    assert one(activation.activated_customers(r)) == 7
    assert one(activation.activation_rate(c, r)) == D("0.8750")
    assert one(activation.early_churn_rate(c)) == D("0.2500")
    assert one(activation.avg_months_to_first_revenue(c, r)) == D("0.17")
    assert one(activation.subscription_activation_rate(c, s)) == pytest.approx(0.75)


def test_day_lags(c, s):
    lags = {row.customer_id: row.days_to_activate
            for row in activation.days_to_activate(c, s).collect()}
    assert lags == {1: -30, 2: 0, 3: 0, 4: 20, 5: -14, 6: -4, 7: None, 8: None}
    summary = activation.days_to_activate_summary(c, s).collect()[0]
    assert summary["count"] == 6
    assert (summary.p25, summary.p50, summary.p75) == (-11.5, -2.0, 0.0)


def test_month_lags(c, s):
    dist = {row.months_to_activate: row["count"]
            for row in activation.months_to_activate_distribution(c, s).collect()}
    assert dist == {0: 5, 1: 1}


def test_cohort_retention(c, r):
    rows = cohorts.cohort_retention(c, r).where("cohort_month = '2024-01-01'").collect()
    got = {row.months_since_signup: row.retention_rate for row in rows}
    assert got == {0: D("0.7500"), 1: D("0.2500"), 2: D("0.2500")}


def test_cohort_revenue_retention(c, r):
    rows = cohorts.cohort_revenue_retention(c, r).collect()
    got = {(row.cohort_month, row.months_since_signup): row.revenue_retention_rate
           for row in rows}
    assert got == {(month(1), 0): D("1.0000"), (month(1), 1): D("0.2500"),
                   (month(1), 2): D("0.2500"), (month(3), 0): None,
                   (month(3), 1): None, (month(4), 0): None}


def test_net_revenue_retention(c, r):
    rows = cohorts.net_revenue_retention(c, r).collect()
    got = {(row.cohort_month, row.months_since_signup):
           (row.retained_customers, row.retained_revenue, row.net_revenue_retention)
           for row in rows}
    assert got == {(month(1), 0): (3, D("2000.00"), D("1.0000")),
                   (month(1), 1): (1, D("500.00"), D("0.2500")),
                   (month(1), 2): (1, D("500.00"), D("0.2500")),
                   (month(3), 0): (1, D("0.00"), None),
                   (month(3), 1): (1, D("50.00"), None),
                   (month(4), 0): (1, None, None)}


def test_net_revenue_retention_leaves_out_late_starters(spark):
    # Made-up accounts: 1 pays from its signup month and expands, 2 starts a
    # month late and is left out, 3 pays before signing up (negative age).
    cust = spark.createDataFrame(
        [(1, dt.date(2024, 5, 3), "basic", None, None, None),
         (2, dt.date(2024, 5, 9), "basic", None, None, None),
         (3, dt.date(2024, 5, 20), "basic", None, None, None)], CUSTOMERS_SCHEMA)
    rev = spark.createDataFrame(
        [(1, "a", 1, dt.date(2024, 5, 1), "subscription", None, D("100.00")),
         (2, "a", 1, dt.date(2024, 6, 1), "subscription", None, D("150.00")),
         (3, "a", 1, dt.date(2024, 6, 1), "refund", None, D("-30.00")),
         (4, "b", 2, dt.date(2024, 6, 1), "subscription", None, D("400.00")),
         (5, "c", 3, dt.date(2024, 4, 1), "subscription", None, D("70.00")),
         (6, "c", 3, dt.date(2024, 5, 1), "subscription", None, D("10.00"))],
        REVENUE_SCHEMA)
    rows = cohorts.net_revenue_retention(cust, rev).collect()
    got = {row.months_since_signup: (row.retained_customers, row.retained_revenue,
                                     row.net_revenue_retention) for row in rows}
    assert got == {0: (2, D("110.00"), D("1.0000")),
                   1: (1, D("120.00"), D("1.0909"))}


def test_revenue(c, r):
    mrr = {row.revenue_date: row.mrr for row in revenue.mrr(r).collect()}
    assert mrr == {month(1): D("2000.00"), month(2): D("600.00"),
                   month(3): D("550.00"), month(4): D("50.00")}
    arpu = {row.revenue_date: row.arpu for row in revenue.arpu(r).collect()}
    assert arpu == {month(1): D("666.67"), month(2): D("300.00"),
                    month(3): D("183.33"), month(4): D("25.00")}
    assert one(revenue.avg_revenue_per_record(r)) == D("320.00")
    assert one(revenue.avg_active_months(r)) == D("1.43")
    by_plan = {row.plan_type: (row.total_revenue, row.avg_monthly_revenue)
               for row in revenue.revenue_by_plan(c, r).collect()}
    assert by_plan == {"premium": (D("2000.00"), D("500.00")),
                       "standard": (D("1000.00"), D("500.00")),
                       "basic": (D("100.00"), D("33.33"))}
    ltv = {row.plan_type: row.avg_ltv for row in revenue.ltv_by_plan(c, r).collect()}
    assert ltv == {"premium": D("1000.00"), "standard": D("1000.00"), "basic": D("50.00")}


def test_segments(c, r):
    assert one(segments.power_user_cutoff(r)) == D("1000.00")
    labels = {row.customer_id: row.user_segment
              for row in segments.customer_segments(r).collect()}
    assert sorted(k for k, v in labels.items() if v == "Power User") == [1, 2, 3]
    share = {row.user_segment: (row.users, row.segment_revenue, row.revenue_contribution_pct)
             for row in segments.segment_revenue_share(r).collect()}
    assert share == {"Power User": (3, D("3000.00"), D("0.9375")),
                     "Regular User": (4, D("200.00"), D("0.0625"))}
    curve = {(row.user_segment, row.months_since_signup): row.avg_ltv
             for row in segments.segment_ltv_curve(c, r).collect()}
    assert [curve[("Power User", a)] for a in range(3)] == [
        D("666.67"), D("1000.00"), D("1000.00")]
    assert [curve[("Regular User", a)] for a in range(2)] == [D("0.00"), D("50.00")]
    early = {row.user_segment: row.avg_early_revenue
             for row in segments.segment_early_revenue(r).collect()}
    assert early == {"Power User": D("1000.00"), "Regular User": D("50.00")}


def test_customer_value_grand_total_matches_mrr(r):
    total = sum(row.total_revenue or 0 for row in grain.customer_value(r).collect())
    assert total == sum(row.mrr or 0 for row in revenue.mrr(r).collect())


def test_mrr_bridge_law(spark, small_dir):
    from mrrkit.plans import metrics
    for row in metrics.mrr_movements(spark, small_dir).collect():
        moved = (row.new_mrr + row.reactivation_mrr + row.expansion_mrr
                 - row.contraction_mrr - row.churned_mrr)
        assert row.mrr - row.previous_mrr == moved, row


def test_months_of_unknown_age_are_one_row_per_customer(spark):
    day, month = dt.date(2024, 1, 15), dt.date(2024, 2, 1)
    customers = spark.createDataFrame(
        [(k, signup, "basic", None, None, None) for k, signup in ((1, day), (2, None), (3, None))], CUSTOMERS_SCHEMA)
    ledger = spark.createDataFrame(
        [(k, None, customer, date, None, None, amount and D(amount)) for k, (customer, date, amount) in enumerate([
            (1, None, 1), (1, None, 2), (1, month, 4), (2, None, 8), (2, month, 16),
            (2, dt.date(2024, 3, 1), None), (2, dt.date(2024, 4, 1), 32), (3, None, None)])], REVENUE_SCHEMA)
    start = dt.date(2024, 1, 1)
    rows = {tuple(row) for row in grain.customer_month_revenue(customers, ledger).collect()}
    assert rows == {(1, start, None, D(3)), (1, start, 1, D(4)), (2, None, None, D(56)), (3, None, None, None)}
    known = grain.cohort_customer_months(customers, ledger).collect()
    assert {tuple(row) for row in known} == {row for row in rows if row[1]} and len(known) == 2
