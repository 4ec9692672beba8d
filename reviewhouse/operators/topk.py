"""Top-k per group.

A ``row_number()`` window followed by ``rank <= k`` is planned by Spark with a
``WindowGroupLimit`` on both sides of the shuffle: every map task keeps only
its own best ``k`` rows per group before anything moves, so a huge group
ships at most ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
