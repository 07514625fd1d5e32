"""Size checks that decide between a broadcast and a shuffled join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when a count proves it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and Spark plans a shuffled join
    (with adaptive skew handling), so a growing side never lands whole in every
    executor's memory.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The single row is broadcast on a constant key, so nothing is shuffled and no
    pairs multiply.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")
