"""The first load from CSV exports: typed tables, repeatable ids, bad lines fail it whole."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from mrrkit.plans.loads import initial_csv_load
from mrrkit.sources import sinks, tables

# The files are made up for the tests; their headers are misspelt on purpose.
CUSTOMERS = """customer_id,signup_date,plan_type,montlhy_fee,acquisiton_cost,churn_date
1,2024-01-31,"premium, ""gold"" ",500.00,100,
2,,PREMIUM,,,2024-03
2,,PREMIUM,,,2024-03
"""
SUBSCRIPTIONS = "id,customer,month,fee\nS-1,1,2024-02-01,500\nS-2,,2024-02,\n"
HEADER = "subscription_id,customer_id,month,monthly_fee,type,amount\n"
REVENUE = ["S-1,1,2024-02-14,500,subscription,500", "S-1,1,2024-02-14,500,subscription,500",
           "S-1,1,2024-02,500,subscription,500", ",,2024-01-09,, Refund ,-5.50", "S-2,9,2024-03,50,subscription,",
           ",,,,,"]


def _write(folder, revenue_files, customers=CUSTOMERS):
    for name, files in {"customers": [customers], "subscriptions": [SUBSCRIPTIONS], "revenue": revenue_files}.items():
        os.makedirs(folder / name)
        for i, text in enumerate(files):
            (folder / name / f"{i}.csv").write_text(text)
    return [str(folder / name) for name in ("customers", "subscriptions", "revenue")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_typed_rows_and_report(spark, tmp_path):
    out = str(tmp_path / "out")
    got = initial_csv_load(spark, *_write(tmp_path, [HEADER + "\n".join(REVENUE)]), out)
    assert got.schema.simpleString() == tables.REVENUE_SCHEMA.simpleString()
    rows = sorted(got.collect())
    assert [r.revenue_id for r in rows] == [1, 2, 3, 4, 5, 6]
    assert rows[0][1:] == (None,) * 6
    assert rows[1][1:] == (None, None, dt.date(2024, 1, 1), " Refund ", None, Decimal("-5.50"))
    assert [r.revenue_date for r in rows[2:5]] == [dt.date(2024, 2, 1)] * 3 and rows[5].customer_id == 9
    customers = sinks.read_snapshot(spark, f"{out}/customers")
    assert customers.schema.simpleString() == tables.CUSTOMERS_SCHEMA.simpleString()
    assert _rows(customers)[0][2] == 'premium, "gold" ' and customers.count() == 3
    subscriptions = sinks.read_snapshot(spark, f"{out}/subscriptions")
    assert subscriptions.schema.simpleString() == tables.SUBSCRIPTIONS_SCHEMA.simpleString()
    assert dict(sinks.read_snapshot(spark, f"{out}/load_report").collect()) == {
        "rows in customers": 3, "rows in subscriptions": 2, "rows in revenue": 6, "customers without signup date": 2,
        "subscription revenue without amount": 1, "revenue without known customer": 3}


def test_ids_do_not_depend_on_how_files_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKETS", 4)
    lines = [f"S-{i % 40},{i % 7},2024-0{i % 3 + 1}-0{i % 5 + 1},50,addon,{i % 11}" for i in range(900)]
    lines += ["S-1,1,2024-02,50,addon,1"] * 500
    one = initial_csv_load(spark, *_write(tmp_path / "a", [HEADER + "\n".join(lines)]))
    monkeypatch.setattr(tables, "COPIES", 100)
    many = initial_csv_load(spark, *_write(tmp_path / "b", [HEADER + "\n".join(lines[i::5]) for i in range(5)]))
    assert _rows(one) == _rows(many)
    assert sorted(r.revenue_id for r in one.collect()) == list(range(1, 1401))
    later = initial_csv_load(spark, *_write(tmp_path / "c", [
        HEADER + "\n".join(lines), HEADER + "S-1,1,2024-04,50,addon,1"]))
    assert set(_rows(one)) < set(_rows(later))


def test_sizes_of_buckets_are_counted_without_grouping_whole_rows(spark):
    plan = tables.assign_revenue_id(spark.range(3).toDF("a"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("AS _copies") == 2  # rows with few copies, and those with many


@pytest.mark.parametrize("line, message", [
    ("S-1,1,2024-02-30,500,subscription,500", "month holds no date: 2024-02-30"),
    ("S-1,1,2024-02,500,subscription,n/a", "amount holds no money: n/a"),
    ("S-1,x1,2024-02,500,subscription,5", "customer_id holds no integer: x1"),
    ("S-1,1, ,500,subscription,5", "month holds no date:"),
    ("S-1,1,2024-02,500,subscription,1,200.00", "(?i)malformed"),
    ("S-1,1,2024-02,500", "(?i)malformed")])
def test_bad_lines_fail_the_load_and_change_no_table(spark, tmp_path, line, message):
    out = str(tmp_path / "out")
    initial_csv_load(spark, *_write(tmp_path / "good", [HEADER + REVENUE[0]]), out)
    with pytest.raises(Exception, match=message):
        initial_csv_load(spark, *_write(tmp_path / "bad", [HEADER + REVENUE[0] + "\n" + line]), out)
    for name in ("customers", "subscriptions", "revenue"):
        assert sinks.latest_version_path(spark, f"{out}/{name}").endswith("version=1")
