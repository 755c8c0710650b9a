"""Picking a few rows of a large table by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many ids (32 MB) go to every executor; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def rows_with(df: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids`` (or is not, with ``how="left_anti"``).

    ``ids`` has a column named ``key`` without repeats and is cheap to count.
    With ``how="inner"`` its other columns are added.
    """
    small = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, key, how)
