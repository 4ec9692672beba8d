"""Weighted sampling without replacement as a race.

Every row draws an exponential arrival time with its weight as the rate, and
the first arrivals are taken.  That is the sampling of Efraimidis and Spirakis
(2006); in logarithms it is the Gumbel top-k trick.  Arrival times are kept as
logarithms, so weights may span any range.

Finding where a budget ends needs no sorted pass over all rows.  Amounts are
summed per narrow slice of arrival time, the slice where the budget ends
follows from a running sum over slices, and only that slice's rows are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.common import uniform


def log_arrival(log_weight: Column, seed: int, *identity: Column) -> Column:
    """Logarithm of the arrival time; the same for rows equal in ``identity``."""
    return F.log(-F.log(uniform(seed, *identity))) - log_weight


def finish_lines(rows: DataFrame, budgets: DataFrame, slices: int = 256) -> DataFrame:
    """(team, last_slice, last): where each team's budget ends.

    ``rows`` has (team, arrival, id, amount) and ``budgets`` (team, budget).
    Rows enter by (arrival, id); a row is in when the middle of its amount
    lies within the budget, so the total misses the budget by half a row at
    most.  ``slices`` is the number of slices for each unit of arrival.
    A team with a budget of 0 or none gets no line: none of its rows is in.
    """
    sliced = rows.withColumn("slice", slice_of(F.col("arrival"), slices))
    sums = sliced.groupBy("team", "slice").agg(F.sum("amount").alias("amount"))
    earlier = Window.partitionBy("team").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (sums.select("team", "slice", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before"))
            .join(budgets.select(F.col("team").alias("b_team"), "budget"),
                  F.col("team").eqNullSafe(F.col("b_team")))
            .where(F.col("before") < F.col("budget"))
            .groupBy("team").agg(F.max_by(F.struct("slice", "before", "budget"), "slice").alias("end"))
            .select(F.col("team").alias("e_team"), "end.*").withColumnRenamed("slice", "e_slice"))
    last = sliced.join(ends, F.col("team").eqNullSafe(F.col("e_team")) & (F.col("slice") == F.col("e_slice")))
    inside = Window.partitionBy("team").orderBy("arrival", "id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("amount").over(inside), F.lit(0)) + F.col("amount") / 2
    return (last.withColumn("middle", middle).groupBy("team", F.col("slice").alias("last_slice"))
            .agg(F.max(F.when(F.col("middle") <= F.col("budget"), F.struct("arrival", "id"))).alias("last")))


def slice_of(arrival: Column, slices: int = 256) -> Column:
    return F.floor(arrival * slices)


def arrives_in_time(arrival: Column, identity: Column, last_slice: Column, last: Column,
                    slices: int = 256) -> Column:
    """Whether a row is in, given its team's finish line."""
    own = slice_of(arrival, slices)
    within = F.struct(arrival.alias("arrival"), identity.alias("id")) <= last
    return F.coalesce((own < last_slice) | ((own == last_slice) & within), F.lit(False))
