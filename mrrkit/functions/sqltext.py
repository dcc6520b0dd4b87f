"""Fragments for writing the metrics as plain SQL over DuckDB-like engines.

The operator modules state each metric a second time as SQL text over the
stored tables (``dim_customers``, ``dim_subscriptions``, ``fact_revenue``).
The tests run that text in DuckDB and compare it with the Spark result, an
independent check of the DataFrame plans.  Division there is exact integer
arithmetic: money becomes integer cents, and a quotient rounded half away
from zero to ``n`` places is ``sign * ((2|a|*10^n + |b|) div 2|b|)``.
"""

from __future__ import annotations

CUSTOMERS = "(SELECT DISTINCT * FROM dim_customers)"
REVENUE = ("(SELECT revenue_id, subscription_id, customer_id, "
           "CAST(date_trunc('month', revenue_date) AS DATE) AS revenue_date, "
           "revenue_type, monthly_fee, amount FROM fact_revenue)")


def month(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def age(m: str, s: str = "signup_date") -> str:
    return f"CAST((year({m}) - year({s})) * 12 + month({m}) - month({s}) AS INTEGER)"


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def half_up(a: str, b: str, places: int, scale_a: int = 0, scale_b: int = 0) -> str:
    """``a / b`` rounded half away from zero to ``places``, as DECIMAL(20,places).

    ``a`` and ``b`` are integer expressions holding values scaled by
    ``10^scale_a`` and ``10^scale_b`` (2 for cents).  NULL when ``b`` is 0 or NULL.
    """
    shift = places + scale_b - scale_a
    if shift < 0:
        raise ValueError("unsupported scale combination")
    num = f"(2 * CAST(abs({a}) AS HUGEINT) * {10 ** shift})"
    q = (f"(sign({a}) * sign({b}) * (({num} + abs({b})) // "
         f"(2 * abs(NULLIF({b}, 0)))))")
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** places} AS DECIMAL(20,{places}))"


def money_mean(x: str, places: int = 2) -> str:
    """Mean of a DECIMAL(.,2) column over its non-NULL values."""
    return half_up(f"sum({cents(x)})", f"count({x})", places, scale_a=2)


def int_mean(x: str, places: int = 2) -> str:
    return half_up(f"sum(CAST({x} AS HUGEINT))", f"count({x})", places)
