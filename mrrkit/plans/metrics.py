"""Every metric as a job over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from the
folder (``dim_customers``, ``dim_subscriptions``, ``fact_revenue`` as Parquet)
and returns the metric as a lazy DataFrame.  Revenue is month-normalised on
read, as every metric expects; the audits that must see the ledger as stored
read it raw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import (activation, approx, cohorts, grain, outlook, plan_changes, quality,
                              revenue, segments)
from mrrkit.session import run_folder
from mrrkit.sources import sinks, tables
from mrrkit.sources.tables import (read_customers, read_revenue, read_subscriptions,
                                   read_tables)


def _revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.normalize_revenue_month(read_revenue(spark, data_dir))


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """A table written to the checkpoint folder and read back.

    For metrics that need the ledger several times: they read it once, reduced to
    customers or customer-months, and start from what was stored.
    """
    path = run_folder(spark, name)
    sinks.write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    months = grain.revenue_customer_months(_revenue(spark, data_dir))
    return grain.as_ledger(_stored(spark, "revenue_months", months))


def _labelled_value(spark: SparkSession, data_dir: str) -> DataFrame:
    value = grain.customer_value(_revenue(spark, data_dir))
    return segments.label_value(_stored(spark, "customer_value", value))


# Activation and churn

def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.total_customers(read_customers(spark, data_dir))


def activated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.activated_customers(_revenue(spark, data_dir))


def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.activation_rate(read_customers(spark, data_dir),
                                      _revenue(spark, data_dir))


def early_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.early_churn_rate(read_customers(spark, data_dir))


def avg_months_to_first_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.avg_months_to_first_revenue(read_customers(spark, data_dir),
                                                  _revenue(spark, data_dir))


def first_subscription_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.first_subscription_month(read_subscriptions(spark, data_dir))


def days_to_activate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.days_to_activate(read_customers(spark, data_dir),
                                       read_subscriptions(spark, data_dir))


def days_to_activate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.days_to_activate_summary(read_customers(spark, data_dir),
                                               read_subscriptions(spark, data_dir))


def subscription_activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.subscription_activation_rate(read_customers(spark, data_dir),
                                                   read_subscriptions(spark, data_dir))


def months_to_activate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.months_to_activate(read_customers(spark, data_dir),
                                         read_subscriptions(spark, data_dir))


def months_to_activate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.months_to_activate_summary(read_customers(spark, data_dir),
                                                 read_subscriptions(spark, data_dir))


def months_to_activate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.months_to_activate_distribution(
        read_customers(spark, data_dir), read_subscriptions(spark, data_dir))


def churn_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.churn_rate_overall(read_customers(spark, data_dir))


def churn_timing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.churn_timing_distribution(read_customers(spark, data_dir))


def tenure_activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.tenure_activation_rate(read_customers(spark, data_dir))


# Cohorts

def cohort_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_signups(read_customers(spark, data_dir))


def cohort_activated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activated(read_customers(spark, data_dir), _revenue(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(read_customers(spark, data_dir), _revenue(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(read_customers(spark, data_dir), _revenue(spark, data_dir))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_retention(read_customers(spark, data_dir),
                                            _revenue(spark, data_dir))


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.net_revenue_retention(read_customers(spark, data_dir),
                                         _revenue(spark, data_dir))


def retention_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_by_plan(read_customers(spark, data_dir), _revenue(spark, data_dir))


def early_vs_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.early_vs_lifetime_value(read_customers(spark, data_dir),
                                           _revenue(spark, data_dir))


# Revenue and lifetime value

def mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr(_revenue(spark, data_dir))


def arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.arpu(_revenue(spark, data_dir))


def avg_revenue_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.avg_revenue_per_record(_revenue(spark, data_dir))


def avg_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.avg_active_months(_revenue(spark, data_dir))


def avg_active_months_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.avg_active_months_by_plan(read_customers(spark, data_dir),
                                             _revenue(spark, data_dir))


def customer_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return grain.customer_month_revenue(read_customers(spark, data_dir),
                                        _revenue(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return grain.customer_value(_revenue(spark, data_dir))


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_plan(read_customers(spark, data_dir), _revenue(spark, data_dir))


def ltv_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.ltv_by_plan(read_customers(spark, data_dir), _revenue(spark, data_dir))


def mrr_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_by_plan(read_customers(spark, data_dir), _revenue(spark, data_dir))


def mrr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_growth(_revenue(spark, data_dir))


def ltv_to_acquisition_cost_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.ltv_to_acquisition_cost_by_plan(read_customers(spark, data_dir),
                                                   _revenue(spark, data_dir))


def top_revenue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_revenue_customers(_revenue(spark, data_dir))


# Power users

def power_user_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.power_user_cutoff(_revenue(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(_revenue(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled_value(spark, data_dir)


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_revenue_share(_revenue(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.profile_of_segments(_labelled_value(spark, data_dir))


def segment_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_plan_mix(read_customers(spark, data_dir), _revenue_by_month(spark, data_dir))


def segment_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_ltv_curve(read_customers(spark, data_dir), _revenue_by_month(spark, data_dir))


def segment_early_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_early_revenue(_revenue_by_month(spark, data_dir))


# Approximate

def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_revenue(spark, data_dir))


def approx_power_user_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_power_user_cutoff(_revenue(spark, data_dir))


def approx_activation_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_activation_lag_quantiles(read_customers(spark, data_dir),
                                                  read_subscriptions(spark, data_dir))


# Audits

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(*read_tables(spark, data_dir))


def missing_signup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_signup_count(read_customers(spark, data_dir))


def missing_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_amount_count(read_revenue(spark, data_dir))


def orphan_revenue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_revenue_count(read_revenue(spark, data_dir),
                                        read_customers(spark, data_dir))


def preview_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_revenue(read_revenue(spark, data_dir))


def first_revenue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.first_revenue_months(read_revenue(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_profile(read_customers(spark, data_dir),
                                 read_subscriptions(spark, data_dir),
                                 read_revenue(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(read_customers(spark, data_dir),
                                  read_subscriptions(spark, data_dir))


def duplicate_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_revenue_rows(read_revenue(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_violations(read_customers(spark, data_dir),
                                          read_subscriptions(spark, data_dir),
                                          read_revenue(spark, data_dir))


def unbilled_subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unbilled_subscription_months(read_subscriptions(spark, data_dir),
                                                read_revenue(spark, data_dir))


def normalize_revenue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _revenue(spark, data_dir)


# Further reports

def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_movements(_revenue(spark, data_dir))


def revenue_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_type_mix(_revenue(spark, data_dir))


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return activation.churn_by_plan(read_customers(spark, data_dir))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_ltv_curve(read_customers(spark, data_dir), _revenue(spark, data_dir))


# Plan changes and outlook

def _plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.PLAN_CHANGES_TABLE)


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_changes.plan_history(_plan_changes(spark, data_dir))


def mrr_change_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_changes.mrr_change_by_cause(_revenue(spark, data_dir), _plan_changes(spark, data_dir))


def plan_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_changes.plan_change_outcomes(_plan_changes(spark, data_dir), _revenue(spark, data_dir))


def churn_survival_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.churn_survival_by_plan(read_customers(spark, data_dir))


def early_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.early_value_forecast(read_customers(spark, data_dir), _revenue_by_month(spark, data_dir))


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.acquisition_payback(read_customers(spark, data_dir), _revenue(spark, data_dir))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.billing_reconciliation(read_subscriptions(spark, data_dir), read_revenue(spark, data_dir))
