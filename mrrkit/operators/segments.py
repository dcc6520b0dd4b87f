"""Power-user segmentation by customer revenue total.

The cutoff is the ``k``-th largest customer total with ``k = ceil(n / 5)`` and
``n`` the number of customer groups (all NULL ids form one group).  That is
exactly the smallest total in the first bucket of ``NTILE(5)`` over totals in
descending order, and ties at the cutoff are all power users.

A global ``NTILE`` or ``ORDER BY`` window sorts every customer in a single
task.  :func:`kth_largest` finds the same value with two partial
aggregations; only their small histograms are ranked in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.functions.frames import attach_row
from mrrkit.functions.expressions import (MONEY, REGULAR_USER, exact_mean, ratio,
                                          segment_label)
from mrrkit.functions.sqltext import REVENUE, cents, half_up, int_mean, money_mean
from mrrkit.operators.grain import (customer_month_revenue, customer_totals,
                                    customer_value)
from mrrkit.operators.grain import CUSTOMER_MONTH_REVENUE_SQL, CUSTOMER_VALUE_SQL
from mrrkit.sources.tables import distinct_customers

# Leading decimal digits that, with the sign and the digit count of a value,
# name its band in the k-th largest search.
LEAD_DIGITS = 4


def _band(value: Column, scale: int) -> Column:
    """Order-preserving band of a decimal value: sign, digit count, leading digits.

    ``a < b`` implies ``band(a) <= band(b)`` whatever the data's range, so no
    statistics pass is needed to place the bands, and one huge total does not
    crowd every other value into one band.  The value is taken as an integer
    of units in its last place; a band holds the values sharing their digit
    count and first ``LEAD_DIGITS`` digits, so values below ``10^LEAD_DIGITS``
    units have a band each, and a band never spans more than a
    ``10^-(LEAD_DIGITS-1)`` fraction of its values' magnitude.
    """
    units = (value * F.lit(10 ** scale)).cast("decimal(38,0)")
    digits = F.abs(units).cast("string")
    key = (F.length(digits).cast("long") * F.lit(10 ** LEAD_DIGITS)
           + F.substring(digits, 1, LEAD_DIGITS).cast("long"))
    return F.when(units < 0, -key).otherwise(key)


def _pick(histogram: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Pick the histogram row holding rank ``rank_col`` counted from the top.

    ``histogram`` has columns ``key``, ``n`` and the wanted rank; it is small
    (the occupied bands, or the distinct values of one band), so the running
    count over it runs in one task by design.  Returns ``key`` and ``rank_in``
    -- the wanted rank within the picked row's range.
    """
    before = Window.orderBy(F.desc(key)).rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("n").over(before), F.lit(0))
    return (histogram.withColumn("above", above)
            .where((F.col("above") < F.col(rank_col))
                   & (F.col("above") + F.col("n") >= F.col(rank_col)))
            .select(key, (F.col(rank_col) - F.col("above")).alias("rank_in")))


def kth_largest(values: DataFrame, col: str,
                k_of_rows: Callable[[Column], Column]) -> DataFrame:
    """Exact ``k``-th largest non-NULL value of the decimal or integer column
    ``values[col]``, equal values counted separately; one row with column
    ``kth`` (NULL without values).

    ``k_of_rows`` maps the number of rows of ``values`` (NULLs included) to
    ``k``, which is capped here at the number of non-NULL values.  Two
    partial aggregations over ``values`` find it: a histogram of the
    data-independent value bands of :func:`_band`, which also yields the row
    counts, and a count of the distinct values inside the one band holding
    rank ``k``.  Only those two small histograms are ranked in a single
    task; the picked band travels to the second pass as a one-row broadcast.
    """
    kind = values.schema[col].dataType
    scale = kind.scale if isinstance(kind, T.DecimalType) else 0
    v = F.col("v")
    src = values.select(F.col(col).alias("v"))
    bands = (src.groupBy(F.when(v.isNotNull(), _band(v, scale)).alias("band"))
             .agg(F.count(F.lit(1)).alias("n")))
    # The whole histogram: the occupied bands plus one row for NULL values.
    whole = Window.partitionBy()
    valued = F.sum(F.when(F.col("band").isNotNull(), F.col("n"))).over(whole)
    ranked = (bands.withColumn("k", F.least(k_of_rows(F.sum("n").over(whole)), valued))
              .where(F.col("band").isNotNull()))
    picked = _pick(ranked, "band", "k")

    in_band = (attach_row(src.where(v.isNotNull()), picked)
               .where(_band(v, scale) == F.col("band")))
    distinct = in_band.groupBy("v", "rank_in").agg(F.count(F.lit(1)).alias("n"))
    # A global aggregate has exactly one row, NULL when nothing was picked.
    return _pick(distinct, "v", "rank_in").agg(F.max("v").alias("kth"))


def cutoff_from_totals(totals: DataFrame, buckets: int = 5) -> DataFrame:
    """One-row cutoff (column ``revenue_80th_percentile``) from customer totals.

    ``totals`` has one row per customer group with a nullable ``total``.
    ``k = ceil(n / buckets)`` capped at the number of non-NULL totals, so with
    fewer non-NULL totals than ``k`` the smallest of them is the cutoff.
    """
    def first_bucket_size(rows: Column) -> Column:
        return F.ceil(rows.cast("decimal(38,0)") / F.lit(buckets)).cast("long")

    return (kth_largest(totals, "total", first_bucket_size)
            .select(F.col("kth").cast(MONEY).alias("revenue_80th_percentile")))


def power_user_cutoff(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Revenue total that admits a customer to the top fifth by revenue."""
    return cutoff_from_totals(customer_totals(revenue), buckets)


def _label(frame: DataFrame, total_col: str, buckets: int) -> DataFrame:
    cutoff = cutoff_from_totals(frame.select(F.col(total_col).alias("total")), buckets)
    return (attach_row(frame, cutoff)
            .withColumn("user_segment",
                        segment_label(total_col, "revenue_80th_percentile"))
            .drop("revenue_80th_percentile"))


def customer_segments(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Every customer group of the ledger labelled power or regular user."""
    return (_label(customer_totals(revenue), "total", buckets)
            .select("customer_id", "user_segment"))


def _segments_with_totals(revenue: DataFrame, buckets: int) -> DataFrame:
    return _label(customer_totals(revenue), "total", buckets)


def customer_value_segments(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Customer value rows with each customer's segment."""
    return label_value(customer_value(revenue), buckets)


def label_value(value: DataFrame, buckets: int = 5) -> DataFrame:
    """Rows of :func:`customer_value` with each customer's segment.

    ``value`` is read twice, for the cutoff and for the labels.
    """
    return _label(value, "total_revenue", buckets)


def segment_revenue_share(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Per segment: customers, revenue and share of all revenue (a fraction)."""
    per_segment = (_segments_with_totals(revenue, buckets)
                   .groupBy("user_segment")
                   .agg(F.count(F.lit(1)).alias("users"),
                        F.sum("total").cast(MONEY).alias("segment_revenue")))
    everything = Window.partitionBy()  # at most two segment rows
    return (per_segment
            .withColumn("revenue_contribution_pct",
                        ratio("segment_revenue",
                              F.sum("segment_revenue").over(everything), 4))
            .orderBy("user_segment"))


def segment_profile(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Unweighted means of the customer value columns per segment, 2 places.

    ``avg_monthly_revenue`` averages the already rounded per-customer means.
    """
    return profile_of_segments(customer_value_segments(revenue, buckets))


def profile_of_segments(labelled: DataFrame) -> DataFrame:
    """:func:`segment_profile` from customer value rows that carry their segment."""
    return (labelled.groupBy("user_segment")
            .agg(F.count(F.lit(1)).alias("users"),
                 exact_mean("active_months", 2).alias("avg_active_months"),
                 exact_mean("avg_monthly_revenue", 2).alias("avg_monthly_revenue"),
                 exact_mean("total_revenue", 2).alias("avg_lifetime_revenue"))
            .orderBy("user_segment"))


def segment_plan_mix(customers: DataFrame, revenue: DataFrame,
                     buckets: int = 5) -> DataFrame:
    """Power and regular users per plan, with one cutoff over all customers."""
    plans = distinct_customers(customers).select("customer_id", "plan_type")
    return (customer_segments(revenue, buckets)
            .join(plans, "customer_id")
            .groupBy("plan_type", "user_segment")
            .agg(F.count_distinct("customer_id").alias("users"))
            .orderBy("plan_type", "user_segment"))


def segment_ltv_curve(customers: DataFrame, revenue: DataFrame,
                      buckets: int = 5) -> DataFrame:
    """Mean running revenue total per segment and months since signup.

    The running total is per customer over its timeline (a NULL age is its own
    point); only customers with a row at an age are averaged there, so the
    curve can fall when big customers stop paying.  The timeline is already
    hash-partitioned by customer, so the running window adds no shuffle.
    """
    timeline = customer_month_revenue(customers, revenue)
    running = (Window.partitionBy("customer_id", F.col("months_since_signup").isNull())
               .orderBy("months_since_signup")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = timeline.withColumn("running_total",
                                     F.sum("monthly_revenue").over(running))
    return (cumulative.join(customer_segments(revenue, buckets), "customer_id")
            .groupBy("user_segment", "months_since_signup")
            .agg(exact_mean("running_total", 2).alias("avg_ltv"))
            .orderBy("user_segment", "months_since_signup"))


def segment_early_revenue(revenue: DataFrame, months: int = 2,
                          buckets: int = 5) -> DataFrame:
    """Mean customer revenue in the ledger's first ``months`` + 1 calendar months.

    The span starts at the earliest revenue month of the whole ledger, not at
    each customer's signup.  Segments use all revenue.
    """
    start = revenue.agg(F.min("revenue_date").alias("start"))
    early = (revenue.where(F.col("customer_id").isNotNull())
             .transform(attach_row, start)
             .where(F.col("revenue_date").between(
                 F.col("start"), F.add_months("start", months)))
             .groupBy("customer_id")
             .agg(F.sum("amount").alias("early")))
    return (early.join(customer_segments(revenue, buckets), "customer_id")
            .groupBy("user_segment")
            .agg(exact_mean("early", 2).alias("avg_early_revenue"))
            .orderBy("user_segment"))


# The same metrics as SQL over the stored tables, for cross-checking in DuckDB.
# Here the cutoff is stated by its definition: the smallest total in the first
# NTILE(5) bucket of totals in descending order.
_TOTALS = f"(SELECT customer_id, sum(amount) AS total FROM {REVENUE} GROUP BY customer_id)"

POWER_USER_CUTOFF_SQL = f"""
SELECT CAST(min(total) FILTER (WHERE bucket = 1) AS DECIMAL(20,2)) AS revenue_80th_percentile
FROM (SELECT total, ntile(5) OVER (ORDER BY total DESC NULLS LAST) AS bucket FROM {_TOTALS})
"""

_SEGMENTS = f"""
SELECT t.customer_id, t.total,
       CASE WHEN t.total >= k.revenue_80th_percentile THEN 'Power User'
            ELSE 'Regular User' END AS user_segment
FROM {_TOTALS} t, ({POWER_USER_CUTOFF_SQL}) k
"""

CUSTOMER_SEGMENTS_SQL = f"SELECT customer_id, user_segment FROM ({_SEGMENTS})"

CUSTOMER_VALUE_SEGMENTS_SQL = f"""
SELECT v.*, s.user_segment
FROM ({CUSTOMER_VALUE_SQL}) v JOIN ({_SEGMENTS}) s
  ON v.customer_id IS NOT DISTINCT FROM s.customer_id
"""

SEGMENT_REVENUE_SHARE_SQL = f"""
SELECT user_segment, count(*) AS users,
       CAST(sum(total) AS DECIMAL(20,2)) AS segment_revenue,
       {half_up(cents('sum(total)'), cents('sum(sum(total)) OVER ()'), 4, 2, 2)}
         AS revenue_contribution_pct
FROM ({_SEGMENTS}) GROUP BY user_segment
"""

SEGMENT_PROFILE_SQL = f"""
SELECT user_segment, count(*) AS users,
       {int_mean('active_months')} AS avg_active_months,
       {money_mean('avg_monthly_revenue')} AS avg_monthly_revenue,
       {money_mean('total_revenue')} AS avg_lifetime_revenue
FROM ({CUSTOMER_VALUE_SEGMENTS_SQL}) GROUP BY user_segment
"""

SEGMENT_PLAN_MIX_SQL = f"""
SELECT c.plan_type, s.user_segment, count(DISTINCT s.customer_id) AS users
FROM ({_SEGMENTS}) s JOIN (SELECT DISTINCT * FROM dim_customers) c
  ON s.customer_id = c.customer_id
GROUP BY ALL
"""

SEGMENT_LTV_CURVE_SQL = f"""
WITH cm AS (
  SELECT *, sum(monthly_revenue) OVER (
           PARTITION BY customer_id, months_since_signup IS NULL
           ORDER BY months_since_signup
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM ({CUSTOMER_MONTH_REVENUE_SQL}))
SELECT s.user_segment, cm.months_since_signup, {money_mean('cm.running')} AS avg_ltv
FROM cm JOIN ({_SEGMENTS}) s ON cm.customer_id = s.customer_id
GROUP BY ALL
"""

SEGMENT_EARLY_REVENUE_SQL = f"""
WITH r AS {REVENUE},
start AS (SELECT min(revenue_date) AS d FROM r),
early AS (
  SELECT customer_id, sum(amount) AS early FROM r, start
  WHERE customer_id IS NOT NULL
    AND revenue_date BETWEEN start.d AND CAST(start.d + INTERVAL 2 MONTH AS DATE)
  GROUP BY customer_id)
SELECT s.user_segment, {money_mean('e.early')} AS avg_early_revenue
FROM early e JOIN ({_SEGMENTS}) s ON e.customer_id = s.customer_id
GROUP BY s.user_segment
"""


__all__ = ["LEAD_DIGITS", "REGULAR_USER", "kth_largest", "cutoff_from_totals",
           "label_value", "profile_of_segments", "power_user_cutoff", "customer_segments", "customer_value_segments",
           "segment_revenue_share", "segment_profile", "segment_plan_mix",
           "segment_ltv_curve", "segment_early_revenue"]
