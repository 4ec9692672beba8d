"""Near-duplicate texts by order MinHash.

A sketch of a text draws several of its word shingles by least hash value and
keeps them in the order in which they stand in the text.  Repeated shingles
count as different ones by a number for each occurrence.  Equal sketches thus
need the same shingles in the same order, as texts at a small edit distance
have (Marcais et al., "Locality-sensitive hashing for the edit distance",
2019).  Texts that share a sketch are compared by a banded alignment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.llm.exact_dedup import normalized
from reviewhouse.llm.prints import followed, mixed, portions, tokens
from reviewhouse.operators.graph import connected_components
from reviewhouse.session import staged

#: Words of a shingle.
SHINGLE_WORDS = 5
#: Texts are near duplicates from a similarity of ALIKE in OF.  Limits are
#: computed in whole numbers, so that pairs exactly at one are not rounded out.
ALIKE, OF = 4, 5
SIMILARITY = ALIKE / OF
#: Sketches of a text, and shingles in each.  Long texts at SIMILARITY share a
#: given sketch with a chance of 0.8 ** 4, and miss all of them once in 37,000
#: times; texts of 8 and 10 shingles do once in 3,300 times.
SKETCHES = 20
DRAWN = 4
#: Near duplicates of at most so many shingles lack at most one of each other's,
#: so sketches of all shingles but one find every such pair.
SHORT = 9
#: Bits that tell whether a text has an odd number of shingles in each of as many cells.
MARKS = 1024
#: Shingles hashed at once, to bound the memory that a very long text needs.
STRETCH = 1 << 16

_MULTIPLIERS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled(shingles: np.ndarray) -> np.ndarray:
    """The shingles of one text, each repeat told apart by its number."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if not len(again):
        return shingles
    place = np.arange(len(ranked))
    first = place.copy()
    first[again] = 0
    number = (place - np.maximum.accumulate(first)).astype(np.uint64)
    out = np.empty_like(shingles)
    out[order] = np.where(number > 0, mixed(ranked + number), ranked)
    return out


def shingled(texts: pa.Array) -> list[np.ndarray]:
    """Labelled shingles of each text.  A shorter text is one shingle; a text without words has none."""
    words, bounds = tokens(texts)
    runs, room = followed(words, bounds, SHINGLE_WORDS)
    found = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= SHINGLE_WORDS:
            found.append(labelled(runs[lo:hi][room[lo:hi]]))
        else:
            found.append(mixed(np.bitwise_xor.reduce(mixed(words[lo:hi] + np.arange(hi - lo, dtype=np.uint64)),
                                                     keepdims=True)) if hi > lo else words[:0])
    return found


def _joined(drawn: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """A hash of each row of shingles in their order, begun with ``sketch``."""
    for k in range(drawn.shape[1]):
        sketch = mixed(sketch) ^ drawn[:, k]
    return mixed(sketch)


def sketches(shingles: np.ndarray) -> np.ndarray:
    """Order MinHash sketches of one text's labelled shingles.  A short text
    has more: one of all its shingles, and one without each of them."""
    places, values = np.zeros((SKETCHES, 0), np.int64), np.zeros((SKETCHES, 0), np.uint64)
    for start in range(0, len(shingles), STRETCH):
        hashed = _MULTIPLIERS[:, None] * shingles[None, start:start + STRETCH]
        hashed ^= hashed >> np.uint64(31)
        values = np.concatenate([values, hashed], axis=1)
        places = np.concatenate([places, np.broadcast_to(np.arange(start, start + hashed.shape[1]), hashed.shape)], 1)
        if values.shape[1] > DRAWN:
            least = np.argpartition(values, DRAWN - 1, axis=1)[:, :DRAWN]
            values, places = np.take_along_axis(values, least, 1), np.take_along_axis(places, least, 1)
    found = _joined(shingles[np.sort(places, axis=1)], np.arange(SKETCHES, dtype=np.uint64))
    if not DRAWN <= len(shingles) <= SHORT:
        return found
    size, more = len(shingles), np.uint64(SKETCHES)
    others = np.broadcast_to(shingles, (size, size))[~np.eye(size, dtype=bool)].reshape(size, size - 1)
    return np.concatenate([found, _joined(shingles[None], np.full(1, more)), _joined(others, np.full(size, more))])


def marks(shingles: np.ndarray) -> np.ndarray:
    """MARKS bits of one text, as 64-bit numbers.  Two texts differ in at most
    as many bits as there are shingles that only one of them has."""
    odd = np.bincount((shingles % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles that an alignment keeps in order, over all shingles of both.

    Shingles of one text are distinct, so the best alignment is a longest
    increasing run of matched places.  Texts at SIMILARITY differ by at most a
    fifth of the longer one, which bounds how far a match may lie off the
    diagonal; matches beyond that band are not aligned.
    """
    longer = max(len(a), len(b))
    if OF * min(len(a), len(b)) < ALIKE * longer or not longer:
        return 0.0
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    banded = OF * np.abs(left - right) <= (OF - ALIKE) * longer
    left, right = left[banded], right[banded]
    if OF * len(left) < ALIKE * longer:
        return 0.0
    right = right[np.argsort(left)]
    kept = len(right)
    if (np.diff(right) < 0).any():
        ends: list[int] = []
        for place in right.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        kept = len(ends)
    return kept / (len(a) + len(b) - kept)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 2):
        found = [sketches(s) if len(s) else s for s in shingled(batch.column(2))]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["doc_id", "text_id", "sketches"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 1):
        found = shingled(batch.column(1))
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * (MARKS // 64)),
                                        pa.array(np.concatenate([marks(s) for s in found])))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(s) for s in found], pa.int64()), bits],
                                         ["text_id", "text", "size", "marks"])


def _may_be_near(ours: str, theirs: str) -> Column:
    """Whether two structs of (size, marks) allow the texts to be near
    duplicates.  At SIMILARITY the shingles that only one text has are at most
    (OF - ALIKE) / (OF + ALIKE) of the sum of both sizes, so no near duplicate is refused."""
    a, b = F.col(ours), F.col(theirs)
    bits = sum(F.bit_count(a["marks"][k].bitwiseXOR(b["marks"][k])) for k in range(MARKS // 64))
    apart = F.greatest(bits, F.abs(a["size"] - b["size"]))
    return (OF + ALIKE) * apart <= (OF - ALIKE) * (a["size"] + b["size"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(portions(batches, 2), 3):
        near = [similarity(a, b) for a, b in zip(shingled(batch.column(2)), shingled(batch.column(3)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.float64())],
                                         ["leader", "member", "similarity"])


def near_links(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """(src, dst): links that join near-duplicate texts.

    ``distinct`` has (text_id, first_id, sketches), a row for each text, and
    ``texts`` (text_id, doc_id, text) holds the texts.  Texts with a common
    sketch share a bucket.  The text that shares most sketches with others
    leads it, which among edited copies is the one they stem from, and is
    compared with all others.  Where a leader finds near duplicates, what it
    leaves over is led again, until nothing is left or a leader finds none.  Most
    texts of a crowded bucket are then in one group, within which no more
    links are needed.  Texts of a bucket that are still in different groups are
    compared if they share one of their rarest shingles, as all near duplicates
    do, so the groups are those that all pairs with a common sketch give.
    """
    entries = distinct.select("text_id", F.explode("sketches").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("mates")).where("mates > 1")
    entries = staged(entries.join(shared, "bucket"), "entries")
    weights = staged(entries.groupBy("text_id").agg(F.sum("mates").alias("weight")), "weights")
    entries = everywhere = entries.select("text_id", "bucket").join(weights, "text_id")
    wanted = distinct.join(weights, "text_id").select(F.col("text_id").alias("w_id"), "first_id")
    texts = staged(texts.join(wanted, (F.col("text_id") == F.col("w_id")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
                   .select("text_id", "text").mapInArrow(_mark, "text_id binary, text string, size long, marks array<long>"),
                   "sketch-mates")
    # Repeated rows give a text several times.
    marked = staged(texts.groupBy("text_id").agg(F.any_value(F.struct("size", "marks")).alias("marks")), "marks")
    side = lambda frame, name, column, new: frame.select(F.col("text_id").alias(name), F.col(column).alias(new))
    texts_of = lambda pairs: (pairs.join(side(texts, "leader", "text", "leading"), "leader")
                              .join(side(texts, "member", "text", "text"), "member").select("leader", "member", "leading", "text"))
    near = lambda pairs, name: staged(texts_of(pairs).mapInArrow(_compare, "leader binary, member binary, similarity double")
                                      .where(F.col("similarity") >= SIMILARITY).select("leader", "member"), name)
    links = compared = None
    while True:
        leaders = (entries.groupBy("bucket").agg(F.max(F.struct("weight", "text_id")).alias("top"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("bucket", F.col("top.text_id").alias("leader")))
        led = staged(entries.join(leaders, "bucket").where("text_id != leader")
                     .select("bucket", "leader", F.col("text_id").alias("member"), "weight"), "led")
        if links is not None and led.isEmpty():
            break
        pairs = led.select("leader", "member").distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["leader", "member"], "left_anti")
        alike = staged(pairs.join(side(marked, "leader", "marks", "ours"), "leader")
                       .join(side(marked, "member", "marks", "theirs"), "member")
                       .where(_may_be_near("ours", "theirs")).select("leader", "member"), "alike")
        found = near(alike, "links")
        links = found if links is None else links.unionByName(found)
        compared = alike if compared is None else compared.unionByName(alike)
        fruitful = led.join(found, ["leader", "member"]).select("bucket").distinct()
        entries = (led.join(found, ["leader", "member"], "left_anti").join(fruitful, "bucket", "left_semi")
                   .select("bucket", F.col("member").alias("text_id"), "weight"))
    across = _across(everywhere, connected_components(links.toDF("src", "dst")), marked, texts)
    return links.unionByName(near(across.join(compared, ["leader", "member"], "left_anti"), "late-links")).toDF("src", "dst")


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 1, 1 << 20):
        found = shingled(batch.column(1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), [len(s) for s in found])),
                                          pa.array(np.concatenate(found).view(np.int64))], ["number", "shingle"])


def rare_shingles(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """(number, shingle): the rarest shingles of each of ``texts`` (number, text), as far as another text has them too.

    ``sizes`` (number, size) has the number of shingles of each text.

    A near duplicate lacks at most n - ALIKE n / OF of a text's n shingles, so
    it has one of any n - ALIKE n / OF + 1 of them.  The rarest come first, and
    most of those are in one text alone.  Texts that share a passage are thus
    brought together only if it makes up nearly ALIKE in OF of them.
    """
    # Dealt by shingle once, which serves both steps.
    listed = texts.mapInArrow(_list_shingles, "number long, shingle long").repartition("shingle").distinct()
    known = listed.withColumn("mates", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    own = Window.partitionBy("number")
    shared = (known.where("mates > 1").withColumn("shared", F.count(F.lit(1)).over(own))
              .withColumn("place", F.row_number().over(own.orderBy("mates", "shingle"))))
    # Of the n - ALIKE n / OF + 1 rarest, those in one text alone are left out.
    return (shared.join(sizes, "number")
            .where(F.col("place") <= F.col("shared") + 1 - F.expr(f"({ALIKE} * size + {OF - 1}) DIV {OF}")).select("number", "shingle"))


def _across(entries: DataFrame, groups: DataFrame, marked: DataFrame, texts: DataFrame) -> DataFrame:
    """(leader, member): texts of one bucket but different groups that may be near duplicates.

    Such texts meet by their rare shingles.  Those outside the group that most
    texts with a shingle are in meet all others, so the members of that group,
    often nearly all, do not meet each other.
    """
    groups = groups.select(F.col("id").alias("text_id"), "component")
    placed = staged(entries.join(groups, "text_id", "left")
                    .select("bucket", "text_id", F.coalesce("component", "text_id").alias("component")), "placed")
    split = placed.groupBy("bucket").agg((F.min("component") != F.max("component")).alias("split")).where("split").select("bucket")
    loose = staged(placed.join(split, "bucket", "left_semi").select("text_id", "component").distinct().join(marked, "text_id")
                   .withColumn("number", F.monotonically_increasing_id()), "loose-texts")
    rare = staged(rare_shingles(texts.join(loose.select("text_id", "number"), "text_id").select("number", "text"),
                                loose.select("number", F.col("marks.size").alias("size")))
                  .join(loose, "number").select("shingle", "text_id", "component", "marks"), "rare-shingles")
    main = (rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("shingle", F.col("top.component").alias("main")))
    rare = staged(rare.join(main, "shingle").withColumn("inside", F.col("component") == F.col("main")), "split-shingles")
    strays = rare.where("NOT inside").select("shingle", F.col("text_id").alias("member"), F.col("component").alias("other"),
                                             F.col("marks").alias("theirs"))
    met = rare.select("shingle", F.col("text_id").alias("leader"), "component", "inside", F.col("marks").alias("ours"))
    return (strays.join(met, (strays["shingle"] == met["shingle"]) & (F.col("component") != F.col("other"))
                        & (F.col("inside") | (F.col("leader") < F.col("member"))) & _may_be_near("ours", "theirs"))
            .select("leader", "member").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, group_size, kept, text_id) for every row of ``docs`` (doc_id, text).

    Texts are near duplicates when the banded alignment of their five-word
    shingles keeps SIMILARITY of them; groups are joined by such links.  The
    document with the least doc_id of a group names it and stays.  A-Z count
    as lower case.  Texts without words, NULL among them, are one group.
    Repeated rows count in ``group_size`` and share one verdict; a NULL doc_id
    is above all others.  If texts of a group share the least doc_id, that with
    the least ``text_id``, the MD5 digest of the text, stays.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    text = normalized(F.col("text"))
    keyed = docs.select("doc_id", F.unhex(F.md5(text.cast("binary"))).alias("text_id"), text.alias("text"))
    sketched = staged(keyed.mapInArrow(_sketch, f"doc_id {doc_type}, text_id binary, sketches array<long>"), "sketches")
    rows = sketched.select("doc_id", F.col("text_id").alias("digest"),
                           F.when(F.size("sketches") > 0, F.col("text_id")).otherwise(F.lit(b"")).alias("text_id"))
    # One row stands for all copies of a text, so copies crowd no bucket.
    first = staged(sketched.where(F.size("sketches") > 0).groupBy("text_id")
                   .agg(F.min("doc_id").alias("first_id"), F.any_value("sketches").alias("sketches")), "distinct-texts")
    links = near_links(first, keyed)
    groups = connected_components(links).select(F.col("id").alias("text_id"), "component")
    rows = staged(rows.join(groups, "text_id", "left")
                  .select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest").alias("row"),
                          F.coalesce("component", "text_id").alias("component")), "grouped")
    sizes = staged(rows.groupBy("component").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("group_size")), "groups")
    return rows.join(sizes, "component").select("row.doc_id", F.col("first.doc_id").alias("group_id"), "group_size",
                                                (F.col("row") == F.col("first")).alias("kept"), F.col("row.digest").alias("text_id"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose texts are nearly the same, and which one of each stays."""
    return near_duplicates(table(spark, source_dir, "documents"))
