"""A hand-made eight-customer business with worked answers.

The customers, plans and amounts are made up for the tests.  They plant the
edge cases: ties at the power-user cutoff, churn on day 90 and day 91, a
skipped month, two rows in one month, a cohort without an age-0 month, a zero
base, a NULL amount, a never-paying customer, a missing signup date and a
revenue row of an unknown customer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mrrkit.sources.tables import CUSTOMERS_SCHEMA, REVENUE_SCHEMA, SUBSCRIPTIONS_SCHEMA


def _d(text):
    if not text:
        return None
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text)


def _m(text):
    return Decimal(text).quantize(Decimal("0.01")) if text else None


CUSTOMER_LINES = """\
1,2024-01-31,premium,500,100,
2,2024-01-01,premium,500,100,2024-03-31
3,2024-01-01,standard,200,60,2024-04-01
4,2024-02-10,basic,50,30,
5,2024-03-15,basic,50,30,2024-04-20
6,2024-04-05,standard,200,,
7,2024-01-20,basic,50,30,
8,,basic,50,30,"""

REVENUE_LINES = """\
S-1-202401,1,2024-01,500,subscription,500
S-1-202402,1,2024-02,500,subscription,500
S-2-202401,2,2024-01,500,subscription,500
S-2-202403,2,2024-03,500,subscription,500
S-3-202401,3,2024-01,200,subscription,200
S-3-202401,3,2024-01-20,200,addon,800
S-4-202403,4,2024-03,50,subscription,50
S-5-202403,5,2024-03,50,subscription,0
S-5-202404,5,2024-04,50,subscription,50
S-6-202404,6,2024-04,200,subscription,
S-99-202402,99,2024-02,100,subscription,100"""


def customers(spark):
    rows = []
    for line in CUSTOMER_LINES.splitlines():
        cid, signup, plan, fee, cost, churn = line.split(",")
        rows.append((int(cid), _d(signup), plan, _m(fee), _m(cost), _d(churn)))
    return spark.createDataFrame(rows, CUSTOMERS_SCHEMA)


def revenue_raw(spark):
    """The ledger as stored: dates on their charge day, ids 1..11."""
    rows = []
    for i, line in enumerate(REVENUE_LINES.splitlines(), start=1):
        sid, cid, month, fee, rtype, amount = line.split(",")
        rows.append((i, sid, int(cid), _d(month), rtype, _m(fee), _m(amount)))
    return spark.createDataFrame(rows, REVENUE_SCHEMA)


def subscriptions(spark):
    """Subscription-type rows of known customers: nine billed months."""
    rows = []
    for line in REVENUE_LINES.splitlines():
        sid, cid, month, fee, rtype, _ = line.split(",")
        if rtype == "subscription" and cid != "99":
            rows.append((sid, int(cid), _d(month), _m(fee)))
    return spark.createDataFrame(rows, SUBSCRIPTIONS_SCHEMA)
