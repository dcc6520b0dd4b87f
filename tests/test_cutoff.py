"""The banded k-th largest search equals the NTILE definition of the cutoff."""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mrrkit.operators import approx, segments

SCHEMA = "customer_id bigint, amount decimal(10,2), revenue_date date"


def _ledger(spark, totals):
    rows = [(i, t, None) for i, t in enumerate(totals)]
    return spark.createDataFrame(rows, SCHEMA)


def _expected(totals, buckets=5):
    n = len(totals)
    values = sorted((t for t in totals if t is not None), reverse=True)
    if not values:
        return None
    k = min(math.ceil(n / buckets), len(values))
    return values[k - 1]


money = st.one_of(
    st.none(),
    st.decimals(min_value=-1000, max_value=1000, places=2),
    st.decimals(min_value=-99_999_999, max_value=99_999_999, places=2),
    st.sampled_from([Decimal("5000.00"), Decimal("0.00"), Decimal("0.01")]))


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(totals=st.lists(money, min_size=0, max_size=60))
def test_cutoff_equals_definition(spark, totals):
    got = segments.power_user_cutoff(_ledger(spark, totals)).collect()
    assert len(got) == 1
    assert got[0][0] == _expected(totals)


def test_cutoff_with_crowded_band(spark):
    # One huge total stretches the range, so all other totals share a band
    # and the second level has to separate them.
    totals = [Decimal("99999999.00")] + [Decimal(i) / 100 for i in range(1, 400)]
    got = segments.power_user_cutoff(_ledger(spark, totals)).collect()[0][0]
    assert got == _expected(totals)


def test_cutoff_ties_make_everyone_power(spark):
    totals = [Decimal("10.00")] * 12
    labels = segments.customer_segments(_ledger(spark, totals)).collect()
    assert {r.user_segment for r in labels} == {"Power User"}


def test_cutoff_plan_has_no_single_task_sort_of_customers(spark):
    df = segments.power_user_cutoff(_ledger(spark, [Decimal(i) for i in range(50)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ntile(" not in plan.lower()


def _ranks_spanned(values_desc, v):
    above = sum(1 for x in values_desc if x > v)
    equal = sum(1 for x in values_desc if x == v)
    return above + 1, above + equal


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(totals=st.lists(money, min_size=1, max_size=80))
def test_approx_cutoff_rank_bound(spark, totals):
    got = approx.approx_power_user_cutoff(_ledger(spark, totals)).collect()[0][0]
    values = sorted((t for t in totals if t is not None), reverse=True)
    if not values:
        assert got is None
        return
    m = len(values)
    k = min(math.ceil(len(totals) / 5), m)
    lo, hi = _ranks_spanned(values, got)
    slack = max(1, 0.01 * m)
    assert got in values
    assert lo - slack <= k <= hi + slack


def test_approx_distinct_within_bound(spark, small_dir):
    from mrrkit.plans import metrics
    rev = metrics.normalize_revenue_month(spark, small_dir)
    exact = {r[0]: r[1] for r in rev.selectExpr("revenue_date", "customer_id").distinct()
             .groupBy("revenue_date").agg({"customer_id": "count"}).collect()}
    got = {r.revenue_date: r.active_customers
           for r in approx.approx_monthly_active_customers(rev).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_kth_largest_every_rank_across_band_edges(spark):
    # Digit-count edges, zero, negatives, and a crowd of values sharing their
    # leading digits (one band) next to a far outlier.
    edges = ["-100000.00", "-99999.99", "-100.00", "-99.99", "-0.01", "0.00", "0.01",
             "0.99", "1.00", "99.99", "100.00", "100.01", "9999.99", "10000.00",
             "99999999.99"]
    crowd = [Decimal("1000000.00") + Decimal(i) / 100 for i in range(0, 300, 7)]
    values = [Decimal(e) for e in edges] + crowd + crowd[:5] + [None, None]
    frame = spark.createDataFrame([(v,) for v in values], "total decimal(20,2)")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for k in [1, 2, 5, 20, 21, 40, 50, len(ordered), len(ordered) + 3]:
        got = segments.kth_largest(frame, "total", lambda rows, k=k: F.lit(k)).collect()
        assert len(got) == 1
        assert got[0][0] == ordered[min(k, len(ordered)) - 1], k


def test_kth_largest_of_nothing_is_null(spark):
    frame = spark.createDataFrame([(None,), (None,)], "total decimal(20,2)")
    got = segments.kth_largest(frame, "total", lambda rows: rows).collect()
    assert [r[0] for r in got] == [None]


def test_kth_largest_of_integers(spark):
    values = [-12345, -1, 0, 7, 7, 9999, 10000, 10001, 123456789] + list(range(500, 560, 3))
    frame = spark.createDataFrame([(v,) for v in values], "total bigint")
    ordered = sorted(values, reverse=True)
    for k in [1, 3, 4, 10, len(ordered)]:
        got = segments.kth_largest(frame, "total", lambda rows, k=k: F.lit(k)).collect()
        assert got[0][0] == ordered[k - 1], k
