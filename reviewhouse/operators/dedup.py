"""Keyed deduplication with a stated survivor.

``first_row_per_key`` keeps, for every key, the one row that sorts first under
a total order.  It is written as ``row_number() ... = 1``, which Spark plans
with a ``WindowGroupLimit`` on *both* sides of the shuffle: every map task
first keeps only its own best row per key, so a key holding a large share of
the rows ships at most one row per task instead of landing whole in one
partition.  The remaining columns break ties, which makes the survivor
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      latest: bool = False, ties: bool = True) -> DataFrame:
    """One row per ``keys``: the least row by ``order`` (ascending, NULL last),
    or with ``latest=True`` the greatest row (descending, NULL lowest).

    Rows that tie on every column are identical, so it does not matter which
    one survives.  ``ties=False`` states that rows equal in key and order are
    copies already; the other columns then take no part, and those that a job
    does not use are never read.  Output columns keep the input order.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order] if ties else []
    if latest:
        sort = [F.col(c).desc_nulls_last() for c in order + rest]
    else:
        sort = [F.col(c).asc_nulls_last() for c in order + rest]
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*sort)))
    return ranked.where(F.col("_rn") == 1).drop("_rn")
