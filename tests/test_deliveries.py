"""Deliveries bring a store up to date: once, whole, and however they are cut."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import  revenue
from mrrkit.plans import deliveries
from mrrkit.sources import sinks, tables

CURRENT = ["customers", "subscriptions", "revenue_months", "customer_month_revenue", "mrr", "arpu", "cohort_retention"]


def _lines(spark, data_dir):
    return [tables.read_table(spark, data_dir, name) for name in (
        tables.LANDING_CUSTOMERS_TABLE, tables.LANDING_SUBSCRIPTIONS_TABLE, tables.LANDING_REVENUE_TABLE)]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _tables(spark, store):
    found = {name: _rows(deliveries.store_table(spark, store, name)) for name in CURRENT}
    rejected = deliveries._Version(spark, store).added("quarantine", deliveries.QUARANTINE_SCHEMA)
    return found | {"revenue": _rows(deliveries.stored_revenue(spark, store)), "quarantine": _rows(rejected)}


def test_repeated_and_split_deliveries_and_a_stop_change_nothing(spark, small_dir, tmp_path, monkeypatch):
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    deliveries.deliver(spark, small_dir, whole)
    once = _tables(spark, whole)
    lines = _lines(spark, small_dir)
    deliveries.apply_delivery(whole, *lines)
    assert _tables(spark, whole) == once

    deliveries.create_store(parts, *tables.read_tables(spark, small_dir))
    cut = F.lit("2026-02-10").cast("timestamp")
    early, late = ([df.where(side) for df in lines] for side in (F.col("ingested_at") < cut, F.col("ingested_at") >= cut))
    assert all(df.count() for df in (*early, *late))
    deliveries.apply_delivery(parts, *early)
    before = _tables(spark, parts)
    with monkeypatch.context() as stop:
        stop.setattr(sinks, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.apply_delivery(parts, *late)
    assert _tables(spark, parts) == before
    deliveries.apply_delivery(parts, *late)
    assert _tables(spark, parts) == once
    deliveries.apply_delivery(parts, *early)
    assert _tables(spark, parts) == once
