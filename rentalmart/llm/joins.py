"""Joins of large tables with tables of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Mark a written table of a few numbers a row for broadcasting, if it has at most a million rows.

    The large side of a join then stays where it is; beyond that size both sides are shuffled as usual.
    """
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST_ROWS else keys
