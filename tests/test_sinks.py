"""Writers: round trips, atomic snapshots and reruns."""

from __future__ import annotations

import os

from mrrkit.operators import grain
from mrrkit.plans import loads, metrics
from mrrkit.sources import sinks
from mrrkit.sources.tables import read_revenue


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_export_round_trip(spark, small_dir, tmp_path):
    back = loads.export_customer_value_csv(spark, small_dir, str(tmp_path / "a"))
    assert _rows(back) == _rows(metrics.customer_value(spark, small_dir))
    folder = tmp_path / "a" / "customer_value"
    text = "".join(open(folder / f).read() for f in sorted(os.listdir(folder))
                   if f.endswith(".csv"))
    assert text.startswith("customer_id,active_months,total_revenue,avg_monthly_revenue")
    first_data = text.splitlines()[1].split(",")
    assert len(first_data[2].split(".")[-1]) == 2


def test_customer_month_csv_round_trip(spark, small_dir, tmp_path):
    back = loads.export_customer_month_revenue_csv(spark, small_dir, str(tmp_path / "b"))
    assert _rows(back) == _rows(metrics.customer_month_revenue(spark, small_dir))


def test_partitioned_write_reads_back(spark, small_dir, tmp_path):
    out = str(tmp_path / "c")
    report = loads.write_revenue_by_month(spark, small_dir, out)
    written = sinks.read_snapshot(spark, f"{out}/revenue")
    original = metrics.normalize_revenue_month(spark, small_dir)
    cols = original.columns
    assert _rows(written.select(*cols)) == _rows(original)
    assert sum(r.row_count for r in report.collect()) == read_revenue(spark, small_dir).count()


def test_snapshot_versions_replace_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.write_snapshot(spark.range(3), path)
    sinks.write_snapshot(spark.range(5), path)
    assert sinks.read_snapshot(spark, path).count() == 5
    assert sorted(os.listdir(path)) == ["version=1", "version=2"]


def test_metrics_refresh_rerun_gives_same_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "m")
    first = _rows(loads.metrics_refresh(spark, small_dir, out))
    tables = ["customer_month_revenue", "customer_value_segments", "mrr", "arpu",
              "cohort_retention"]
    before = {t: _rows(sinks.read_snapshot(spark, f"{out}/{t}")) for t in tables}
    second = _rows(loads.metrics_refresh(spark, small_dir, out))
    assert first == second
    for t in tables:
        assert _rows(sinks.read_snapshot(spark, f"{out}/{t}")) == before[t]
    assert before["mrr"] == _rows(metrics.mrr(spark, small_dir))
    assert before["cohort_retention"] == _rows(metrics.cohort_retention(spark, small_dir))
    assert before["customer_value_segments"] == _rows(
        metrics.customer_value_segments(spark, small_dir))


def test_normalisation_is_idempotent(spark, small_dir):
    once = metrics.normalize_revenue_month(spark, small_dir)
    from mrrkit.sources.tables import normalize_revenue_month
    assert _rows(normalize_revenue_month(once)) == _rows(once)


def test_repartitioning_changes_no_metric(spark, small_dir):
    r = metrics.normalize_revenue_month(spark, small_dir)
    assert _rows(grain.customer_value(r.repartition(3))) == _rows(grain.customer_value(r))


def test_partitioned_tables_without_rows_can_be_read(spark, tmp_path):
    empty = spark.createDataFrame([], "k int, v string")
    sinks.write_snapshot(empty, str(tmp_path / "t"), partition_by=["k"])
    assert sinks.read_snapshot(spark, str(tmp_path / "t"), empty.schema).count() == 0


def test_two_writers_never_share_a_version(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    sinks.write_snapshot(spark.range(3), table)
    monkeypatch.setattr(sinks, "versions", lambda *_: [])  # a listing from before the first write
    second = sinks.write_snapshot(spark.range(5), table)
    monkeypatch.undo()
    assert second.endswith("version=2")
    assert sinks.read_snapshot(spark, table).count() == 5


def test_files_follow_partitions_not_tasks(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).selectExpr("id", "id % 12 AS month")
    sinks.write_table(rows, str(tmp_path / "t"), partition_by=["month"])
    assert len(list((tmp_path / "t").glob("month=*/*.parquet"))) <= 24
