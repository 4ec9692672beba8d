"""Graph algorithms on edge DataFrames (columns ``src``, ``dst``).

Every algorithm is a sequence of joins and aggregations: per-node state lives
in a DataFrame keyed by node, messages travel along edges by a join, and are
combined by a partial (map-side) aggregate, so a node with a huge number of
edges is reduced piecewise in many tasks.  Iterative algorithms write
their state to a table every round, which cuts the lineage and lets a lost executor
recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.keys import add_dense_key
from reviewhouse.operators.tiles import numbered
from reviewhouse.session import staged


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Both directions of every edge between different nodes, once each."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): each node labelled with the least node id joined to it.

    Min-label propagation: nodes begin with the least id among themselves and
    their neighbours.  Every round each node takes the least label among
    itself and its neighbours, and then jumps to its label's label
    (shortcutting), which shortens long paths quickly.  Stops when a round
    changes nothing.
    """
    links = undirected_simple(edges).persist()
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    labels = staged(both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("near"))
                    .select("id", F.least("id", "near").alias("label")), "labels")
    while True:
        offered = links.join(labels, links.src == labels.id).select(F.col("dst").alias("id"), "label")
        own = labels.select("id", "label", F.col("label").alias("old"))
        proposed = (own.unionByName(offered, allowMissingColumns=True).groupBy("id")
                    .agg(F.min("label").alias("label"), F.max("old").alias("old")))
        hop = proposed.select(F.col("id").alias("l_id"), F.col("label").alias("l_label"))
        jumped = (proposed.join(hop, proposed.label == hop.l_id, "left")
                  .select("id", F.least("label", F.coalesce("l_label", "label")).alias("label"), "old"))
        jumped = staged(jumped, "labels")
        labels = jumped.select("id", "label")
        if jumped.where("label != old").isEmpty():
            break
    links.unpersist()
    return labels.select("id", F.col("label").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float | None = None) -> DataFrame:
    """(id, rank): stationary PageRank; dangling mass is spread evenly.

    Power iteration until no node's rank changes by more than ``tol`` in a
    round.  The default, 1e-4 / N, keeps ranks within 0.1% of the fixed point,
    and the number of rounds does not grow with the graph.
    One aggregate per round returns two scalars to the driver (the change and
    the next round's dangling mass); each round's ranks are written to a
    table, which cuts the lineage.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    nodes = nodes_of(e).persist()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    if tol is None:
        tol = 1e-4 / n
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).persist()
    flags = nodes.join(out_deg.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left") \
        .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling")).persist()
    ranks = staged(flags.select("id", "dangling", F.lit(1.0 / n).alias("rank")), "ranks")
    dangling = ranks.where("dangling").agg(F.sum("rank")).collect()[0][0] or 0.0
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (weighted.join(ranks.select("id", "rank"), weighted.src == ranks.id)
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
        new = (flags.join(flow, flags.id == flow.dst, "left")
               .select("id", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                       .alias("rank")))
        new = staged(new, "ranks")
        delta, dangling = (new.join(ranks.select("id", F.col("rank").alias("old")), "id")
                           .agg(F.max(F.abs(F.col("rank") - F.col("old"))),
                                F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)))
                           .collect()[0])
        ranks = new
        if (delta or 0.0) <= tol:
            break
    weighted.unpersist()
    flags.unpersist()
    nodes.unpersist()
    return ranks.select("id", "rank")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(id, degree, triangles) on the undirected simple graph.

    Each edge is oriented from the endpoint of lower (degree, id) to the
    higher one; a triangle is then found exactly once, at its lowest node, as
    two out-edges closed by a third.  Orienting toward higher degree keeps
    every node's out-degree below sqrt(2m), so no hub enumerates pairs of its
    many neighbours (Suri and Vassilvitskii, "Counting triangles and the curse
    of the last reducer", WWW 2011).
    """
    links = undirected_simple(edges)
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    ranked = links.join(degree.select(F.col("src"), F.col("degree").alias("d_src")), "src") \
        .join(degree.select(F.col("src").alias("dst"), F.col("degree").alias("d_dst")), "dst")
    lower = (F.col("d_src") < F.col("d_dst")) | ((F.col("d_src") == F.col("d_dst")) & (F.col("src") < F.col("dst")))
    oriented = ranked.where(lower).select("src", "dst", "d_dst").persist()
    a = oriented.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("d_dst").alias("db"))
    c = oriented.select(F.col("src").alias("a2"), F.col("dst").alias("c"), F.col("d_dst").alias("dc"))
    wedges = a.join(c, a.a == c.a2).where(
        (F.col("db") < F.col("dc")) | ((F.col("db") == F.col("dc")) & (F.col("b") < F.col("c"))))
    closing = oriented.select(F.col("src").alias("b2"), F.col("dst").alias("c2"))
    tri = wedges.join(closing, (wedges.b == closing.b2) & (wedges.c == closing.c2)).select("a", "b", "c")
    credits = (tri.select(F.col("a").alias("id")).union(tri.select(F.col("b").alias("id")))
               .union(tri.select(F.col("c").alias("id")))
               .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    out = (degree.select(F.col("src").alias("id"), "degree").join(credits, "id", "left")
           .select("id", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))
    return out


def label_propagation(edges: DataFrame, max_rounds: int = 500) -> DataFrame:
    """(id, community): label propagation on the undirected graph.

    Nodes adopt the label most frequent among their neighbours, ties to the
    least label, but keep their own if it is as frequent.  Each round a
    different half of the nodes may change, so that neighbours do not swap
    labels forever.  It ends when no node wants to change, and raises an error
    if that takes more than ``max_rounds`` rounds.
    """
    # Every round sends a label along every link, so ids are replaced by numbers in their order.
    nodes = staged(add_dense_key(nodes_of(edges.select("src", "dst")), "node", ["id"]), "nodes")
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The links stay where their first node is; only labels move.
    links = numbered(undirected_simple(edges), src=nodes, dst=nodes).repartition(partitions, "src").persist()
    labels = nodes.withColumn("label", F.col("node"))
    for turn in range(max_rounds):
        now = labels.select("node", "label")
        sent = links.join(now, links.src == now.node).select(F.col("dst").alias("voter"), "label").repartition(partitions, "voter")
        votes = sent.groupBy("voter", "label").agg(F.count(F.lit(1)).alias("votes"))
        own = labels.select(F.col("node").alias("own_node"), F.col("label").alias("own"))
        polled = votes.join(own, votes.voter == own.own_node).groupBy("voter", "own").agg(
            F.min(F.struct(-F.col("votes"), "label")).alias("best"),
            F.max(F.when(F.col("label") == F.col("own"), F.col("votes")).otherwise(0)).alias("own_votes"))
        wishes = (polled.where(-F.col("best.col1") > F.col("own_votes"))
                  .select("voter", F.col("best.label").alias("wish")))
        half = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
        new = staged(labels.join(wishes, labels.node == wishes.voter, "left").select(
            "id", "node", F.when(half, F.coalesce("wish", "label")).otherwise(F.col("label")).alias("label"),
            F.col("wish").isNotNull().alias("restless")), "labels")
        labels = new.drop("restless")
        if new.where("restless").isEmpty():
            links.unpersist()
            names = nodes.select(F.col("id").alias("community"), F.col("node").alias("label"))
            return labels.join(names, "label").select("id", "community")
    raise RuntimeError(f"communities still change after {max_rounds} rounds")
