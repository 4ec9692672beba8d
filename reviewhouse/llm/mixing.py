"""Mixing sources to target weights.

Each source gets a target number of words.  A target above the source's size
first takes every document once per complete epoch; the rest is a weighted
sample without replacement, in which documents of higher quality tend to come
first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.llm.common import table, word_count
from reviewhouse.llm.races import arrives_in_time, finish_lines, log_arrival
from reviewhouse.session import staged

#: Relative weights of the sources in code-point order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix as a multiple of the words there are.
MIX_RATIO = 1.5
#: No source is repeated more often than this.
MAX_EPOCHS = 2.0
#: Characters that mark markup residue, spam and tables rather than prose.
NOISE = "#*$%&|<>"


def text_quality(text: Column) -> Column:
    """Between 0.1 and 1: falls with the share of noise characters."""
    length = F.greatest(F.length(text), F.lit(1))
    noise = (F.length(text) - F.length(F.translate(text, NOISE, ""))) / length
    return F.coalesce(F.greatest(F.lit(1.0) - noise * 10, F.lit(0.1)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   ratio: float = MIX_RATIO, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    All sources together get ``ratio`` times the total size, shared by weight.
    No target exceeds ``max_epochs`` times its source; the excess goes to the
    others by weight.  Such shares have one common price per unit of weight,
    and sources reach their limit in the order of limit over weight, so one
    pass in that order finds the price.  There is one row per source, few
    enough to be ordered in one task.
    """
    if ratio > max_epochs:
        raise ValueError("the sources cannot fill the mix: ratio is above max_epochs")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_epochs)
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * ratio
    price = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    priced = ranked.withColumn("price", price)
    # The price holds from the first source on that it does not fill.
    settled = F.min(F.when(F.col("price") <= F.col("full_at"), F.struct("full_at", "price"))).over(Window.partitionBy())
    return priced.select("source", "source_size",
                         F.least(F.col("limit"), F.coalesce(F.col("weight") * settled["price"], F.col("limit")))
                         .alias("target"))


def mix_plan(measured: DataFrame, seed: int = 0, **shares) -> tuple[DataFrame, DataFrame]:
    """Per source its targets, complete epochs and finish line; and the rows.

    ``measured`` has (doc_id, source, size, quality).  Both results are staged
    tables or cheap to recompute from one.
    """
    rows = staged(measured.withColumn("arrival", log_arrival(F.log("quality"), seed, F.col("doc_id"))), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, **shares), "mix-targets")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    targets = targets.withColumn("epochs", epochs)
    rest = targets.select(F.col("source").alias("team"),
                          (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"))
    lines = finish_lines(rows.select(F.col("source").alias("team"), "arrival", F.col("doc_id").alias("id"),
                                     F.col("size").alias("amount")), rest)
    plan = targets.join(lines, targets.source.eqNullSafe(lines.team), "left").drop("team")
    return staged(plan, "mix-plan"), rows


def copies(arrival: Column, identity: Column) -> Column:
    """How often the mix takes a document, given its source's plan."""
    return F.col("epochs") + arrives_in_time(arrival, identity, F.col("last_slice"), F.col("last")).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       text_quality(F.col("text")).alias("quality"))


def mix_sizes(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``
    (doc_id, source, text; other columns are ignored).

    ``taken`` is the words the mix takes from the row: a whole multiple of its
    size.  A NULL source is a source of its own, last in order.  A NULL or
    empty text has size 0.  Rows that repeat a doc_id are taken alike, and
    NULL counts as one doc_id.  The same input gives the same mix.
    """
    plan, rows = mix_plan(measure(docs), seed, **shares)
    named = plan.withColumnRenamed("source", "p_source")
    return (rows.join(named, rows.source.eqNullSafe(named.p_source))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies(F.col("arrival"), F.col("doc_id"))).alias("taken")))


def mixed(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often
    as it is taken.  Texts are neither shuffled nor joined to other texts."""
    plan, _ = mix_plan(measure(docs), seed, **shares)
    plan = plan.select(F.struct("source").alias("mix_source"), F.struct("epochs", "last_slice", "last").alias("mix"))
    kept = docs.select(F.struct(*docs.columns).alias("doc"))
    arrival = log_arrival(F.log(text_quality(F.col("doc.text"))), seed, F.col("doc.doc_id"))
    times = F.col("mix.epochs") + arrives_in_time(arrival, F.col("doc.doc_id"), F.col("mix.last_slice"),
                                                  F.col("mix.last")).cast("long")
    return (kept.join(plan, F.col("doc.source").eqNullSafe(F.col("mix_source.source")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("copy")).select("doc.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the standard mix takes from each document."""
    return mix_sizes(table(spark, source_dir, "documents"))
