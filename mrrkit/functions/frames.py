"""Attaching one-row results (global statistics, a picked band) to a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(frame: DataFrame, row: DataFrame) -> DataFrame:
    """Every row of ``frame`` with the columns of the one-row frame ``row``.

    ``row`` must hold at most one row by construction -- a global aggregate
    (``df.agg(...)`` without grouping) or the single band picked from a
    histogram -- so the result never has more rows than ``frame``: values are
    appended, no pairs are formed.  The row travels as a broadcast, and the
    join against it runs inside the probe side's pipelined stage.  This reads
    the input fewer times than scalar subqueries, which re-plan the statistic
    for each use.
    """
    return frame.crossJoin(F.broadcast(row))
