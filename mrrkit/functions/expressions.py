"""Month arithmetic and exact rounding used by every metric.

All money stays DECIMAL.  Rates and means are rounded half away from zero from
a high-precision decimal quotient, never from a double, so a mean such as
1.005 rounds to 1.01 exactly as a person would do it by hand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output types of the metric columns.
MONEY = "decimal(20,2)"
RATE = "decimal(20,4)"

POWER_USER = "Power User"
REGULAR_USER = "Regular User"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month (NULL stays NULL)."""
    return F.trunc(_col(c), "month")


def month_age(month: Column | str, signup: Column | str = "signup_date") -> Column:
    """Whole calendar months from the signup date's month to ``month``.

    ``(year(m) - year(s)) * 12 + month(m) - month(s)``: negative when the month
    precedes signup, NULL when either date is NULL.
    """
    m, s = _col(month), _col(signup)
    return ((F.year(m) - F.year(s)) * 12 + F.month(m) - F.month(s)).cast("int")


def ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    The numerator is widened to DECIMAL(22,4) so the quotient keeps at least 18
    fractional digits before the single rounding step.  A zero or NULL
    divisor gives NULL.
    """
    q = F.try_divide(_col(num).cast("decimal(22,4)"), _col(den))
    return F.round(q, scale).cast(f"decimal(20,{scale})")


def exact_mean(c: Column | str, scale: int = 2) -> Column:
    """Mean of the non-NULL values, rounded once from the exact quotient."""
    return ratio(F.sum(_col(c)), F.count(_col(c)), scale)


def segment_label(total: Column | str, cutoff: Column | str) -> Column:
    """Power user when the total reaches the cutoff; NULL totals are regular."""
    return (F.when(_col(total) >= _col(cutoff), F.lit(POWER_USER))
            .otherwise(F.lit(REGULAR_USER)))
