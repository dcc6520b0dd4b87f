"""Dated plan history, and what plan and price changes do to revenue.

``changes`` holds the recorded plan changes: ``change_id`` (in the order they were
entered), ``customer_id``, ``effective_month``, ``plan_type`` and ``monthly_fee``.
Entries can be corrected by later ones, entered late or twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.expressions import MONEY, exact_mean, month_start, ratio
from mrrkit.functions.sqltext import REVENUE, half_up, int_mean, month


def plan_history(changes: DataFrame) -> DataFrame:
    """The periods of each customer's plan and fee.

    Of several entries for one month the last one made holds.  A period starts where
    an entry that holds changes plan or fee, and lasts until the next begins;
    ``valid_to`` is NULL for the last.  Entries without customer or month are left out.
    """
    entries = (changes.where(F.col("customer_id").isNotNull() & F.col("effective_month").isNotNull())
               .groupBy("customer_id", month_start("effective_month").alias("valid_from"))
               .agg(F.max_by(F.struct("plan_type", "monthly_fee"), "change_id").alias("terms")))
    by_month = Window.partitionBy("customer_id").orderBy("valid_from")
    # A struct is never NULL, so only a customer's first entry has no terms before it.
    periods = entries.withColumn("before", F.lag("terms").over(by_month)).where(
        F.col("before").isNull() | ~F.col("terms").eqNullSafe(F.col("before")))
    return periods.select("customer_id", "valid_from", F.lead("valid_from").over(by_month).alias("valid_to"),
                          "terms.plan_type", "terms.monthly_fee")


def mrr_change_by_cause(revenue: DataFrame, changes: DataFrame) -> DataFrame:
    """Growth and shrinkage of MRR, split into plan upgrades, downgrades and usage.

    Compares each customer that has revenue rows in a month and in the one before.  The
    part of the change that the fees in force explain is an upgrade or a downgrade, the
    rest is usage.  Law: the three parts add up to ``revenue_change``.

    Periods and revenue months are laid on one timeline per customer, where the last
    period begun gives the fee.  A timeline has a few rows a month at most, however
    many rows the ledger has for a customer, and nothing is joined.
    """
    months = (revenue.where(F.col("customer_id").isNotNull() & F.col("revenue_date").isNotNull())
              .groupBy("customer_id", F.col("revenue_date").alias("month"))
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue")))
    starts = plan_history(changes).select("customer_id", F.col("valid_from").alias("month"),
                                          F.struct("monthly_fee").alias("period"))
    timeline = months.unionByName(starts, allowMissingColumns=True)
    so_far = (Window.partitionBy("customer_id").orderBy("month", F.col("period").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    paid = (timeline.withColumn("fee", F.last("period", ignorenulls=True).over(so_far)["monthly_fee"])
            .where(F.col("period").isNull())
            .select("month", F.lag("month").over(by_month).alias("before"),
                    (F.col("revenue") - F.lag("revenue").over(by_month)).alias("change"),
                    F.coalesce(F.col("fee") - F.lag("fee").over(by_month), F.lit(0)).alias("fee_part")))
    compared = paid.where((F.col("before") == F.add_months("month", -1)) & (F.col("change") != 0))

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    return (compared.groupBy(F.col("month").alias("revenue_date"),
                             F.when(F.col("change") > 0, "expansion").otherwise("contraction").alias("movement"))
            .agg(F.count(F.lit(1)).alias("customers"), total("change").alias("revenue_change"),
                 total(F.greatest("fee_part", F.lit(0))).alias("upgrade_change"),
                 total(F.least("fee_part", F.lit(0))).alias("downgrade_change"),
                 total(F.col("change") - F.col("fee_part")).alias("usage_change"))
            .orderBy("revenue_date", "movement"))


def plan_change_outcomes(changes: DataFrame, revenue: DataFrame,
                         last_month: str = "2025-12-01") -> DataFrame:
    """Revenue before and after each kind of plan or price change, and who still pays.

    Compares the three calendar months before a change with the three that begin with
    it, so changes count only if those end by ``last_month``.  ``retained_rate`` is the
    share of changes whose customer has a revenue row in the third month.

    Each change looks up its six months by customer and month in the customer-month
    grain, so a customer with many changes and months makes no more rows than that.
    """
    history = Window.partitionBy("customer_id").orderBy("valid_from")
    fee, old_fee = F.col("monthly_fee"), F.lag("monthly_fee").over(history)
    kinds = (plan_history(changes)
             .select("customer_id", "valid_from", F.lag("valid_from").over(history).alias("previous"),
                     F.lag("plan_type").over(history).alias("from_plan"), F.col("plan_type").alias("to_plan"),
                     F.when(fee > old_fee, "up").when(fee < old_fee, "down").when(fee == old_fee, "same")
                     .alias("fee_change"))
             .where(F.col("previous").isNotNull()
                    & (F.col("valid_from") <= F.add_months(F.lit(last_month).cast("date"), -2))))
    steps = kinds.withColumn("step", F.explode(F.sequence(F.lit(-3), F.lit(2)))).withColumn(
        "revenue_date", F.add_months("valid_from", F.col("step")))
    months = (revenue.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "revenue_date")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")))
    kind = ["from_plan", "to_plan", "fee_change"]

    def part(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0)).cast(MONEY)

    outcomes = (steps.join(months, ["customer_id", "revenue_date"], "left")
                .groupBy("customer_id", "valid_from", *kind)
                .agg(part(F.col("step") < 0).alias("before"), part(F.col("step") >= 0).alias("after"),
                     F.count(F.when(F.col("step") == 2, F.col("revenue"))).alias("retained")))
    return (outcomes.groupBy(*kind)
            .agg(F.count(F.lit(1)).alias("changes"), exact_mean("before", 2).alias("avg_revenue_before"),
                 exact_mean("after", 2).alias("avg_revenue_after"),
                 ratio(F.sum("retained"), F.count(F.lit(1)), 4).alias("retained_rate"))
            .orderBy(*kind))


# The same as SQL over the stored tables, for cross-checking in DuckDB.
PLAN_HISTORY_SQL = f"""
WITH entries AS (
  SELECT customer_id, {month('effective_month')} AS valid_from, plan_type, monthly_fee
  FROM dim_plan_changes WHERE customer_id IS NOT NULL AND effective_month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, {month('effective_month')} ORDER BY change_id DESC) = 1),
starts AS (
  SELECT *, lag(valid_from) OVER w AS before, lag(plan_type) OVER w AS old_plan, lag(monthly_fee) OVER w AS old_fee
  FROM entries WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       plan_type, monthly_fee
FROM starts
WHERE before IS NULL OR plan_type IS DISTINCT FROM old_plan OR monthly_fee IS DISTINCT FROM old_fee
"""

MRR_CHANGE_BY_CAUSE_SQL = f"""
WITH months AS (
  SELECT customer_id, revenue_date AS m, coalesce(sum(amount), 0) AS revenue
  FROM {REVENUE} WHERE customer_id IS NOT NULL AND revenue_date IS NOT NULL GROUP BY 1, 2),
periods AS ({PLAN_HISTORY_SQL}),
fees AS (
  SELECT months.*, p.monthly_fee AS fee
  FROM months LEFT JOIN periods p ON p.customer_id = months.customer_id
   AND p.valid_from <= m AND (p.valid_to IS NULL OR m < p.valid_to)),
compared AS (
  SELECT a.m, a.revenue - b.revenue AS change, coalesce(a.fee - b.fee, 0) AS fee_part
  FROM fees a JOIN fees b ON a.customer_id = b.customer_id AND a.m = CAST(b.m + INTERVAL 1 MONTH AS DATE)
  WHERE a.revenue <> b.revenue)
SELECT m AS revenue_date, CASE WHEN change > 0 THEN 'expansion' ELSE 'contraction' END AS movement,
       count(*) AS customers, CAST(sum(change) AS DECIMAL(20,2)) AS revenue_change,
       CAST(sum(greatest(fee_part, 0)) AS DECIMAL(20,2)) AS upgrade_change,
       CAST(sum(least(fee_part, 0)) AS DECIMAL(20,2)) AS downgrade_change,
       CAST(sum(change - fee_part) AS DECIMAL(20,2)) AS usage_change
FROM compared GROUP BY 1, 2
"""

PLAN_CHANGE_OUTCOMES_SQL = f"""
WITH kinds AS (
  SELECT customer_id, valid_from, lag(valid_from) OVER w AS previous, lag(plan_type) OVER w AS from_plan,
         plan_type AS to_plan, sign(monthly_fee - lag(monthly_fee) OVER w) AS rise
  FROM ({PLAN_HISTORY_SQL}) WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
outcomes AS (
  SELECT from_plan, to_plan, CASE rise WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' END AS fee_change,
         coalesce(sum(amount) FILTER (WHERE revenue_date < valid_from), 0) AS before,
         coalesce(sum(amount) FILTER (WHERE revenue_date >= valid_from), 0) AS after,
         max(CASE WHEN revenue_date = CAST(valid_from + INTERVAL 2 MONTH AS DATE) THEN 1 ELSE 0 END) AS retained
  FROM kinds k LEFT JOIN {REVENUE} r ON r.customer_id = k.customer_id
   AND revenue_date BETWEEN CAST(valid_from - INTERVAL 3 MONTH AS DATE) AND CAST(valid_from + INTERVAL 2 MONTH AS DATE)
  WHERE previous IS NOT NULL AND valid_from <= DATE '2025-10-01'
  GROUP BY k.customer_id, valid_from, from_plan, to_plan, fee_change)
SELECT from_plan, to_plan, fee_change, count(*) AS changes,
       {half_up('CAST(sum(before) * 100 AS HUGEINT)', 'count(*)', 2, 2)} AS avg_revenue_before,
       {half_up('CAST(sum(after) * 100 AS HUGEINT)', 'count(*)', 2, 2)} AS avg_revenue_after,
       {int_mean('retained', 4)} AS retained_rate
FROM outcomes GROUP BY 1, 2, 3
"""
