"""Small source helpers: CSV deliveries, renames, ids, date parsing, key audit."""

from __future__ import annotations

import datetime as dt

import pytest
from mrrkit.operators.activation import tenure_activation_rate
from mrrkit.operators.quality import primary_key_violations
from mrrkit.sources import sinks
from mrrkit.sources.tables import (LANDING_CUSTOMERS_TABLE, assign_revenue_id,
                                   read_table, rename_columns)


def test_inferred_csv_read(spark, tmp_path):
    spark.createDataFrame([(1, "2024-01-05", "9.50")], "a int, b string, c string").write.option(
        "header", True).csv(str(tmp_path / "x"))
    df = sinks.read_csv_inferred(spark, str(tmp_path / "x"))
    types = dict(df.dtypes)
    assert types["a"] == "int" and types["c"] == "double"


def test_rename_and_ids(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "montlhy_fee int")
    fixed = assign_revenue_id(rename_columns(df, {"montlhy_fee": "monthly_fee"}))
    assert fixed.columns == ["revenue_id", "monthly_fee"]
    assert fixed.select("revenue_id").distinct().count() == 3


def test_future_churn_date_changes_no_other_tenure(spark):
    rows = [(i, dt.date(2024, 1, i), None) for i in range(1, 10)]
    schema = "customer_id long, signup_date date, churn_date date"
    def rate(extra, **options):
        return tenure_activation_rate(spark.createDataFrame(rows + [extra], schema), **options).first()
    assert rate((10, dt.date(2024, 1, 10), dt.date(2030, 1, 1))).activated_customers == 0
    assert rate((10, dt.date(2024, 1, 10), dt.date(2024, 1, 11)), as_of="2024-03-01").activated_customers == 9


def test_primary_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    got = {r.k: r.row_count for r in primary_key_violations(df, "k").collect()}
    assert got == {1: 2, None: 1}
