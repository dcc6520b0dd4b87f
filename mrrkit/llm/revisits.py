"""Web captures that say "not modified": find the full response that each one stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a not-modified response that don't replace those of the stored one: they
#: describe the connection or the body that was (not) sent.
NOT_MERGED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
    "trailer", "transfer-encoding", "upgrade",
]
#: Query parameters that name a visit, not a page.
VISIT_PARAMETERS = "utm_[a-z]+|fbclid|gclid|jsessionid|phpsessid|sessionid"


def canonical_url(url: Column) -> Column:
    """A key that spellings of one address share.

    Scheme, user, ``www``, default port, fragment and closing slashes go; the host is in
    lower case; parameters are sorted, without those that only name a visit.
    """
    bare = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (
        p != "") & ~p.rlike(rf"^(?i:{VISIT_PARAMETERS})(?:=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))
                                       ).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of several spellings of one name the last in order counts."""
    named = F.transform(F.map_entries(headers), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    names = F.array_distinct(F.transform(named, lambda h: h["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(named, lambda h: h["key"] == n), -1)["value"]))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether validators match: entity tags if both have one, else dates of last change."""
    def tag(h: Column) -> Column:
        return F.regexp_replace(F.element_at(h, F.lit("etag")), "^W/", "")

    def changed(h: Column) -> Column:
        return F.element_at(h, F.lit("last-modified"))
    return F.coalesce(tag(revisit) == tag(response), changed(revisit) == changed(response), F.lit(True))


def resolve_revisits(captures: DataFrame, period: str = "day") -> DataFrame:
    """What every capture stands for: its own response, or an earlier one not modified since.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` and ``headers``
    (a map).  A capture of status 200 is a full response.  One of status 304 is joined
    to the latest full response of the same canonical URL before it (captures of one
    moment count in the order of their ids), and their validators are checked.

    Returns a row for each capture: ``record_id``, ``url_key``, ``captured_at``,
    ``outcome``, ``refers_to`` (record_id of the response that holds the body) and
    ``headers``.  Outcomes: ``full``; ``resolved``, with the stored headers updated by
    those that a 304 may change; ``modified``, when the validators differ; ``missing``,
    without an earlier response; ``other`` for all other statuses.  The last three keep
    their own headers and refer to nothing.

    A URL with very many captures is split by ``period``: within each the latest
    response is carried forward, and between them only one row a period.  Captures
    without URL or time are never joined: they are ``full``, ``missing`` or ``other``.
    Rows that repeat a record_id are each resolved.  An empty table gives an empty result.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "status",
        _lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
        F.date_trunc(period, "captured_at").alias("period"))
    placed = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    full = F.coalesce(F.col("status") == 200, F.lit(False))
    response = F.struct("captured_at", "record_id", F.map_entries("headers").alias("headers"))

    latest = (rows.where(placed & full).groupBy("url_key", "period").agg(F.max(response).alias("latest")))
    periods = rows.where(placed).select("url_key", "period").distinct().join(latest, ["url_key", "period"], "left")
    earlier = Window.partitionBy("url_key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("url_key", "period", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))

    # Unplaced rows get a group of their own each, so that they don't gather in one.
    alone = F.when(~placed, F.xxhash64("record_id", F.monotonically_increasing_id()))
    before = (Window.partitionBy("url_key", "period", "alone").orderBy("captured_at", "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    within = F.last(F.when(full, response), ignorenulls=True).over(before)
    known = (rows.withColumn("alone", alone).withColumn("within", within)
             .join(carried, ["url_key", "period"], "left")
             .withColumn("stored", F.when(F.col("alone").isNull(), F.coalesce("within", "carried"))))

    stored = F.map_from_entries("stored.headers")
    update = F.map_filter("headers", lambda name, _: ~name.isin(NOT_MERGED))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name)), update)
    outcome = (F.when(full, "full").when(F.coalesce(F.col("status") != 304, F.lit(True)), "other")
               .when(F.col("stored").isNull(), "missing")
               .when(_agree(F.col("headers"), stored), "resolved").otherwise("modified"))
    resolved = F.col("outcome") == "resolved"
    return known.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome",
        F.when(full, F.col("record_id")).when(resolved, F.col("stored.record_id")).alias("refers_to"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"))
