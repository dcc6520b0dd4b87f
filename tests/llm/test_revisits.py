"""Not-modified captures against a plain search for the latest earlier response."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mrrkit.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id long, url string, captured_at timestamp, status int, headers map<string,string>, "
          "period string, stored int")


@pytest.mark.parametrize("url, key", [
    ("HTTP://www.Example.com:80/a/?b=2&a=1&utm_source=x#top", "example.com/a?a=1&b=2"),
    ("https://user@example.com", "example.com"), ("//example.com/A//", "example.com/A"),
    ("example.com/?", "example.com"), ("", ""), (None, None)])
def test_canonical_url(spark, url, key):
    row = spark.createDataFrame([(url,)], "u string").select(canonical_url(F.col("u")).alias("k")).first()
    assert row.k == key


def plain_outcome(rows, row):
    record_id, url, at, status, headers = row[:5]
    if status == 200:
        return "full", record_id
    if status != 304:
        return "other", None
    earlier = [r for r in rows if r[3] == 200 and None not in (url, at, r[1], r[2])
               and r[1].lower().rstrip("/") == url.lower().rstrip("/") and (r[2], r[0]) < (at, record_id)]
    if not earlier:
        return "missing", None
    stored = max(earlier, key=lambda r: (r[2], r[0]))
    tags = [(h or {}).get("ETag") for h in (headers, stored[4])]
    return ("modified", None) if None not in tags and tags[0] != tags[1] else ("resolved", stored[0])


def test_outcomes_match_plain_search(spark):
    pick, start = random.Random(8), datetime(2024, 1, 1)
    rows = [(i, pick.choice(["a.org/x", "A.org/x/", "b.org", "c.org/?", None]),
             pick.choice([None] + [start + timedelta(hours=pick.randrange(200))] * 9),
             pick.choice([200, 304, 304, 404, None]),
             pick.choice([None, {}, {"ETag": '"1"'}, {"ETag": '"1"'}, {"ETag": '"2"'}]), "clash", 3)
            for i in range(400)]
    captures = spark.createDataFrame(rows, SCHEMA)
    for period in ("day", "year"):
        got = {r.record_id: (r.outcome, r.refers_to) for r in resolve_revisits(captures, period).collect()}
        assert got == {r[0]: plain_outcome(rows, r) for r in rows}


def test_permitted_headers_are_merged(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, "a.org", at, 200, {"ETag": '"1"', "Content-Type": "text/html", "Age": "5", "X": "old"}, "", 0),
            (2, "a.org", at + timedelta(days=3), 304, {"etag": 'W/"1"', "x": "new", "content-type": "no", "X": "newer"}, "", 0)]
    found = {r.record_id: r.headers for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2] | {"x": "?"} == {"etag": 'W/"1"', "content-type": "text/html", "age": "5", "x": "?"}
    assert found[2]["x"] in ("new", "newer")
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
