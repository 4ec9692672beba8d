"""The prefix trie of conversations: where they share their first turns.

A turn is known by a 128-bit fingerprint of its role and text, and a
conversation by the sequence of its turns.  Sequences are dealt to shards by
range, copies of one sequence also by conversation, so a beginning shared by
most conversations fills many shards instead of one.  Within a shard,
sequences are sorted as matrices of turn ids, padded to equal length.  Masks
of the columns that change from row to row, accumulated from left to right,
mark where a node of the trie starts, and all figures of a node are sums over
its rows.  A node that reaches into the next shard is therefore put together by
adding up its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.prints import mixed
from reviewhouse.session import staged

#: Turns in a shard, about.
SHARD_TURNS = 1 << 19
#: Columns of a matrix.  Conversations that tie so far are sorted on by the next ones.
BAND = 16

#: The type of a conversation's turns.
SEQUENCE = "array<struct<high:long,low:long,bytes:long>>"
NOTHING = hashlib.sha256().hexdigest()
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: Nodes within a shard, and parts of those that reach beyond it.  The parts have
#: the fingerprint ``node`` of their turns; ``parent`` is that of a parent in parts.
PARTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in FIGURES),
                   ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int64()), ("ends", pa.string())])
PARTS_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
             "ends_sha256 string, node binary, parent binary, shard long, ends string")


def sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): a fingerprint and the UTF-8 bytes of each turn of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, and where that ties by role and
    text.  A NULL role or text is empty; rows with a NULL conv_id are left out.
    """
    held = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    # The sign bit stays free, so that padding is below every id.
    half = lambda seed: F.xxhash64(F.lit(seed), "role", "text").bitwiseAND(F.lit((1 << 63) - 1))
    said = F.struct(half(1).alias("high"), half(2).alias("low"), F.octet_length("text").cast("long").alias("bytes"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    placed = held.select("conv_id", F.struct(place.alias("place"), said.alias("said")).alias("turn"))
    return placed.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["said"]).alias("turns"))


def in_order(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in the order of their turns and then of ``conv``, and for each in
    that order how many turns it shares with the one before.

    ``ids`` has two columns and holds the turns of all rows, those of a row from its place in ``starts`` on."""
    order = np.argsort(conv, kind="stable")
    shared = np.zeros(len(order), np.int64)
    tied, run = np.arange(len(order)), np.zeros(len(order), np.int64)
    for at in range(0, int(lengths.max(initial=0)), BAND):
        rows, column = order[tied], at + np.arange(BAND)
        real = column < lengths[rows][:, None]
        padded = np.where(real[..., None], ids[np.where(real, starts[rows][:, None] + column, 0)], -1)
        by = np.lexsort([*padded.reshape(len(rows), -1).T[::-1], run])
        order[tied], real, padded = rows[by], real[by], padded[by]
        change = np.ones(real.shape, bool)
        change[1:] = (padded[1:] != padded[:-1]).any(axis=2) | (run[1:] != run[:-1])[:, None]
        change = np.logical_or.accumulate(change, axis=1)
        shared[tied] += (~change & real).sum(axis=1)
        run = np.cumsum(change[:, -1])
        goes_on = real[:, -1] & (np.bincount(run)[run] > 1)
        tied, run = tied[goes_on], run[goes_on]
        if not len(tied):
            break
    return order, shared


def prefixes(turns: np.ndarray) -> list[bytes]:
    """A fingerprint of the first d turns, for each d from 0 on."""
    value = np.zeros(2, np.uint64)
    found = [value.tobytes()]
    for turn in turns.view(np.uint64):
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + turn + np.uint64(1))
        found.append(value.tobytes())
    return found


def joined(conv: np.ndarray) -> str:
    return ",".join(map(str, conv.tolist()))


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard, or their parts.

    Rows marked as ``lent`` are the last one of the shard before and the first
    one of the next.  They show which nodes reach beyond the shard, and count
    for nothing.
    """
    turns = shard["turns"].combine_chunks()
    bounds = turns.offsets.to_numpy().astype(np.int64)
    ids = np.column_stack([turns.values.field(name).to_numpy() for name in ("high", "low")])
    total = np.concatenate([[0], np.cumsum(turns.values.field("bytes").to_numpy())])
    conv, lent = shard["conv_id"].to_numpy(), shard["lent"].to_numpy()
    order, shared = in_order(ids, bounds[:-1], np.diff(bounds), conv)
    start, length, conv, lent = bounds[:-1][order], np.diff(bounds)[order], conv[order], lent[order]
    next_shared = np.append(shared[1:], -1)
    # The last row of a sequence that no other one continues.
    leaf = next_shared < length
    own = np.flatnonzero(~lent)
    # Down to these depths, the first and the last node reach beyond the shard.
    before = int(shared[own[0]]) if own[0] > 0 else -1
    behind = int(next_shared[own[-1]])
    first_names, last_names = (prefixes(ids[start[row]:start[row] + max(depth, 0)]) for row, depth in ((own[0], before), (own[-1], behind)))
    number = int(shard["shard"][0].as_py())
    found, rows, above = [], own, np.zeros(len(order), np.int64)
    upper_conv, upper_name = np.zeros(1, np.int64), np.full(1, None, object)
    for depth in range(int(length[own].max()) + 1):
        rows = rows[length[rows] >= depth]
        fresh = shared[rows] < depth
        fresh[0] = True
        first = np.flatnonzero(fresh)
        # Turns that the row before has too are saved, here and deeper.
        own_turn = max(depth, 1) - 1
        saved = total[start[rows] + np.maximum(shared[rows], own_turn)] - total[start[rows] + own_turn]
        ended = length[rows] == depth
        least = np.minimum.reduceat(conv[rows], first)
        children, leaves, saved, ending = (np.add.reduceat(values.astype(np.int64), first)
                                           for values in (~ended & (shared[rows] <= depth), leaf[rows], saved, ended))
        name = np.full(len(first), None, object)
        if depth <= before:
            name[0] = first_names[depth]
        if depth <= behind:
            name[-1] = last_names[depth]
        # Conversations that end at a node come before those that go on.
        ends = np.full(len(first), "", object)
        for node in np.flatnonzero(ending):
            ends[node] = joined(conv[rows[first[node]:first[node] + ending[node]]])
        digest = [NOTHING if not text else hashlib.sha256(text.encode()).hexdigest() for text in ends]
        parts, parent = name != None, above[rows[first]]  # element by element
        parent_conv = pa.array(upper_conv[parent], mask=np.full(len(first), depth == 0) | (upper_name[parent] != None))
        found.append(pa.table([least, np.full(len(first), depth), parent_conv, np.diff(np.append(first, len(rows))), children, leaves, saved,
                               pa.array(digest, pa.string()), pa.array(name, pa.binary()), pa.array(upper_name[parent], pa.binary()),
                               np.full(len(first), number), pa.array(np.where(parts, ends, None), pa.string())], schema=PARTS))
        above[rows] = np.cumsum(fresh) - 1
        upper_conv, upper_name = least, name
    return pa.concat_tables(found)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its parts, which come together and in the order of their shards."""
    node = digest = None
    some = False

    def whole() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None}], PARTS)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node:
                    yield whole()
                node, digest, some = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in FIGURES:
                    node[name] += part[name]
            if part["ends"]:
                digest.update(("," * some + part["ends"]).encode())
                some = True
    if node:
        yield whole()


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """A row for each node of the trie of ``conversations`` (conv_id, turns), as ``sequences`` gives them.

    A node stands for the first ``depth`` turns that its ``n_convs``
    conversations share, and is named by the least ``conv_id`` among them and
    its depth.  ``n_leaves`` counts the nodes without children in its subtree,
    itself included.  ``saved_tokens`` are the bytes that need not be processed
    again if every node of the subtree is processed once.  ``ends_sha256`` is the
    digest of the conversations that end here.  Conversations without turns
    count at the root, which has no parent.  Each conv_id should come once;
    repeated ones count as different conversations.
    """
    spark = conversations.sparkSession
    held = staged(conversations.select("conv_id", "turns"), "conversations")
    turns = held.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS + 1)
    dealt = staged(held.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id().cast("long")), "shards")
    row = F.struct("turns", "conv_id")
    ends = dealt.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # One row for each shard.
    near = Window.orderBy("shard")
    lent = (ends.select("shard", F.array(F.lag("last").over(near), F.lead("first").over(near)).alias("rows"))
            .select("shard", F.explode("rows").alias("row")).where("row IS NOT NULL").select("row.conv_id", "row.turns", "shard", F.lit(True).alias("lent")))
    parts = staged(dealt.withColumn("lent", F.lit(False)).unionByName(lent).groupBy("shard").applyInArrow(shard_nodes, PARTS_DDL), "nodes")
    across = staged(parts.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
                    .mapInArrow(_add_up, PARTS_DDL), "nodes-across-shards")
    nodes = parts.where("node IS NULL").unionByName(across)
    upper = across.select(F.col("node").alias("upper"), F.col("conv_id").alias("upper_conv_id"))
    below = (nodes.where("parent IS NOT NULL").join(upper, F.col("parent") == F.col("upper"))
             .withColumn("parent_conv_id", F.col("upper_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    return nodes.where("parent IS NULL").select(columns).unionByName(below.select(columns))
