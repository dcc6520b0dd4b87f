"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.tables import staged


def _nearest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with m, the smallest of a and the ends that a is linked to.

    The minimum is aggregated before it is joined back, so that a node with very many
    links costs no single task more than its share of the rows.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(lowest, "a").withColumn("m", F.least("a", "m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    near = _nearest(links)
    return (near.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a > b").distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every linked node that isn't the smallest of its component.

    ``links`` has two columns of ids.  Alternating star steps (every node points its
    larger neighbours, then its smaller ones, to the smallest node it knows) turn each
    component into a star around its smallest node, in about log(size) rounds.  Each
    round is written to the shared checkpoint folder; only its row count and checksum
    reach the driver.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links, seen = staged(links.where("a > b").distinct(), "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        links = staged(_small_star(_large_star(links)), "links")
