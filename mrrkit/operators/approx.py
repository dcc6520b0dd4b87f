"""Approximate variants for dashboards over very large ledgers.

They trade a bounded error for single-pass, mergeable sketches: HyperLogLog++
for distinct customers and Greenwald-Khanna quantile summaries for ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.expressions import MONEY
from mrrkit.operators.activation import QUARTILES, days_to_activate
from mrrkit.operators.grain import customer_totals

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most count / ACCURACY.
ACCURACY = 100_000
# Grid of quantile levels probed in one pass for a data-dependent rank.
GRID = 2000


def approx_monthly_active_customers(revenue: DataFrame,
                                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct paying customer ids per revenue month."""
    return (revenue.groupBy("revenue_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long")
                 .alias("active_customers"))
            .orderBy("revenue_date"))


def approx_power_user_cutoff(revenue: DataFrame, buckets: int = 5) -> DataFrame:
    """Approximate top-fifth cutoff from one quantile sketch of the totals.

    The wanted rank ``m - k + 1`` (ascending, among ``m`` non-NULL totals)
    depends on the data, while sketch quantile levels must be constants, so
    the sketch is asked for a fixed grid of ``GRID + 1`` levels and the grid
    level at or just below the wanted fraction is picked.  With ``m <= GRID``
    that level hits the wanted rank exactly; above, the rank error stays
    under ``m / GRID + m / ACCURACY + 1``.
    """
    grid = [i / GRID for i in range(GRID + 1)]
    totals = customer_totals(revenue)
    stats = totals.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("total").alias("m"),
        F.percentile_approx("total", grid, ACCURACY).alias("q"))
    k = F.least(F.expr(f"(n + {buckets - 1}) div {buckets}"), F.col("m"))
    level = F.floor(F.try_divide(F.lit(GRID) * (F.col("m") - k + 1), F.col("m"))).cast("int")
    return stats.select(
        F.when(F.col("m") > 0, F.element_at("q", level + 1))
        .cast(MONEY).alias("revenue_80th_percentile"))


def approx_activation_lag_quantiles(customers: DataFrame,
                                    subscriptions: DataFrame) -> DataFrame:
    """Exact count and sketch quartiles of the non-NULL day lags."""
    q = F.percentile_approx("days_to_activate", QUARTILES, ACCURACY)
    return (days_to_activate(customers, subscriptions)
            .agg(F.count("days_to_activate").alias("count"), q.alias("q"))
            .select("count", *[F.col("q")[i].cast("int").alias(name)
                               for i, name in enumerate(["p25", "p50", "p75"])]))
