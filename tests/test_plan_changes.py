"""Plan history, its effect on revenue, survival and forecasts, on hand-written rows.

Customers, plans and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from mrrkit.operators import outlook, plan_changes, quality
from mrrkit.plans import metrics

CHANGES = "change_id long, customer_id long, effective_month date, plan_type string, monthly_fee decimal(10,2)"
LEDGER = "customer_id long, revenue_date date, amount decimal(10,2)"


def _month(text):
    return dt.date.fromisoformat(text + "-01")


def _changes(spark, *rows):
    return spark.createDataFrame([(i, c, m and _month(m), p, f and Decimal(f)) for i, (c, m, p, f) in enumerate(rows)], CHANGES)


def _ledger(spark, *rows):
    return spark.createDataFrame([(c, _month(m), a if a is None else Decimal(a)) for c, m, a in rows], LEDGER)


def test_periods_follow_the_last_entry_of_each_month(spark):
    changes = _changes(spark, (1, "2024-05", "premium", "500"), (1, "2024-01", "basic", "50"), (1, "2024-02", "basic", "50"),
                       (1, "2024-03", "gold", "70"), (1, "2024-03", "basic", None), (1, "2024-04", "basic", None),
                       (2, "2026-02", None, None), (None, "2024-01", "basic", "50"), (3, None, "basic", "50"))
    got = [(r.customer_id, r.valid_from.isoformat()[:7], r.valid_to and r.valid_to.isoformat()[:7], r.plan_type, r.monthly_fee)
           for r in plan_changes.plan_history(changes).orderBy("customer_id", "valid_from").collect()]
    assert got == [(1, "2024-01", "2024-03", "basic", Decimal(50)), (1, "2024-03", "2024-05", "basic", None),
                   (1, "2024-05", None, "premium", Decimal(500)), (2, "2026-02", None, None, None)]


def test_mrr_changes_are_split_by_cause(spark):
    changes = _changes(spark, (1, "2024-01", "basic", "50"), (1, "2024-02", "premium", "500"), (2, "2024-01", "premium", "500"),
                       (2, "2024-02", "basic", "50"), (4, "2024-02", "basic", "50"))
    ledger = _ledger(spark, (1, "2024-01", "50"), (1, "2024-02", "500"), (1, "2024-02", "30"), (2, "2024-01", "500"),
                     (2, "2024-02", "520"), (3, "2024-01", "9"), (3, "2024-02", None), (4, "2024-01", "5"), (4, "2024-02", "7"),
                     (5, "2024-01", "5"), (5, "2024-03", "7"), (None, "2024-01", "1"), (None, "2024-02", "2"))
    got = [(r.revenue_date.month, r.movement, r.customers, *map(int, r[3:])) for r in
           plan_changes.mrr_change_by_cause(ledger, changes).collect()]
    assert got == [(2, "contraction", 1, -9, 0, 0, -9), (2, "expansion", 3, 502, 450, -450, 502)]


def test_causes_add_up_to_the_movements(spark, small_dir):
    causes = {(r.revenue_date, r.movement): r for r in metrics.mrr_change_by_cause(spark, small_dir).collect()}
    for r in causes.values():
        assert r.upgrade_change + r.downgrade_change + r.usage_change == r.revenue_change
    for r in metrics.mrr_movements(spark, small_dir).collect():
        for movement, value in (("expansion", r.expansion_mrr), ("contraction", -r.contraction_mrr)):
            found = causes.get((r.revenue_date, movement))
            assert (found.revenue_change if found else 0) == value


def test_outcomes_of_changes(spark):
    changes = _changes(spark, (1, "2024-01", "basic", "50"), (1, "2024-05", "premium", "500"), (2, "2024-01", "basic", "50"),
                       (2, "2024-05", "premium", "500"), (3, "2024-01", "basic", "50"), (3, "2025-11", "premium", "500"),
                       (4, "2024-01", None, None), (4, "2024-02", None, "50"))
    ledger = _ledger(spark, (1, "2024-01", "99"), (1, "2024-02", "50"), (1, "2024-04", "50"), (1, "2024-05", "500"),
                     (1, "2024-07", None), (1, "2024-08", "99"), (2, "2024-04", "0.01"))
    got = [tuple(map(str, r)) for r in plan_changes.plan_change_outcomes(changes, ledger).collect()]
    assert got == [("None", "None", "None", "1", "0.00", "0.00", "0.0000"),
                   ("basic", "premium", "up", "2", "50.01", "250.00", "0.5000")]


def test_survival_counts_those_who_have_not_left(spark):
    day = dt.date.fromisoformat
    rows = [(1, day("2025-10-31"), None), (2, day("2025-10-01"), day("2025-11-30")), (2, day("2025-10-01"), day("2025-11-30")),
            (3, day("2025-08-15"), day("2026-01-01")), (4, day("2025-12-31"), day("2025-12-31")),
            (5, day("2026-01-01"), None), (6, day("2025-05-02"), day("2025-05-01")), (7, None, None)]
    customers = spark.createDataFrame([(i, "basic", s, c) for i, s, c in rows],
                                      "customer_id long, plan_type string, signup_date date, churn_date date")
    got = [tuple(r)[1:] for r in outlook.churn_survival_by_plan(customers).collect()]
    assert got == [(0, 4, 1, 1 / 4, 3 / 4), (1, 3, 1, 1 / 3, pytest.approx(1 / 2)), (2, 2, 0, 0, pytest.approx(1 / 2)),
                   (3, 1, 0, 0, pytest.approx(1 / 2)), (4, 1, 0, 0, pytest.approx(1 / 2))]


def test_payback_counts_early_revenue_and_ignores_later_refunds(spark):
    day = dt.date.fromisoformat
    rows = [(1, "100", "2024-03-05"), (2, "100", "2024-03-05"), (3, "0", "2024-03-05"), (4, "9", "2024-03-31"),
            (5, None, "2024-03-05"), (6, "9", "2025-01-01")]
    customers = spark.createDataFrame([(i, None, day(s), c and Decimal(c)) for i, c, s in rows],
                                      "customer_id long, plan_type string, signup_date date, acquisition_cost decimal(10,2)")
    ledger = _ledger(spark, (1, "2024-02", "60"), (1, "2024-05", "40"), (1, "2024-06", "-90"), (2, "2024-03", "99.99"),
                     (2, "2025-04", "5"), (4, "2024-01", "9"))
    got = [tuple(r) for r in outlook.acquisition_payback(customers, ledger).collect()]
    assert [r[:4] for r in got] == [(None, m, 4, 2 if m < 2 else 3) for m in range(13)]
    assert str(got[2][4]) == "0.7500"


def test_billing_differences(spark):
    bills = spark.createDataFrame([(s, 1, None, f and Decimal(f)) for s, f in (
        ("paid", "50"), ("unpaid", "50"), ("twice", "50"), ("no fee", None), ("free", "0"))],
        "subscription_id string, customer_id long, subscription_month date, monthly_fee decimal(10,2)")
    ledger = spark.createDataFrame([(s, t, a and Decimal(a)) for s, t, a in (
        ("paid", " Subscription\t", "50"), ("paid", "addon", "7"), ("twice", "subscription", "50"), ("twice", "SUBSCRIPTION", "50"),
        ("unpaid", "subscription", None), ("unknown", "subscription", "5"), (None, "subscription", "1"), (None, "subscription", "2"))],
        "subscription_id string, revenue_type string, amount decimal(10,2)")
    got = {r.subscription_id: (r.charges, int(r.received), r.difference and int(r.difference))
           for r in quality.billing_reconciliation(bills, ledger).collect()}
    assert got == {"unpaid": (1, 0, -50), "twice": (2, 100, 50), "no fee": (0, 0, None), "unknown": (1, 5, None), None: (2, 3, None)}


def test_forecast_beats_the_median_on_customers_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = metrics.early_value_forecast(spark, folder).toPandas()
    known = rows[rows.later_revenue.notna()]
    held_out, learned = known[known.held_out], known[~known.held_out]
    assert len(held_out) > 1000 and not rows[rows.later_revenue.isna()].held_out.any()
    assert rows.customer_id.is_unique and rows.predicted_revenue.notna().all()
    later = held_out.later_revenue.astype(float)
    error = (later - held_out.predicted_revenue).abs().mean()
    assert error <= 0.7 * (later - learned.later_revenue.astype(float).median()).abs().mean()


def test_forecast_uses_nothing_after_the_third_month(spark):
    pick = random.Random(2)
    signup = dt.date(2024, 1, 10)
    customers = spark.createDataFrame(
        [(i, signup, "basic", None) for i in range(200)] + [(900, dt.date(2025, 9, 1), "basic", None), (901, dt.date(2025, 11, 1), "basic", None)],
        "customer_id long, signup_date date, plan_type string, churn_date date")
    rows = [(i, m, pick.choice(["50", "500"])) for i in range(200) for m in ("2024-01", "2024-03", "2024-06", "2025-03")]
    def forecast(extra):
        df = outlook.early_value_forecast(customers, _ledger(spark, *rows, *extra))
        return {r.customer_id: r for r in df.collect()}
    plain = forecast([])
    assert set(plain) == {*range(200), 900} and plain[900].later_revenue is None and not plain[900].held_out
    assert plain[5].later_revenue == sum(Decimal(a) for i, m, a in rows if i == 5 and m == "2024-06")
    held_out = next(i for i, r in plain.items() if r.held_out)
    changed = forecast([(held_out, "2024-07", "9999")])
    assert changed[held_out].later_revenue == plain[held_out].later_revenue + 9999
    assert changed[held_out].predicted_revenue == plain[held_out].predicted_revenue
