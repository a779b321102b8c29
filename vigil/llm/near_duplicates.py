"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification, classes.

Shingles of five words, weighted by how often they occur, send exponentially distributed
arrivals to the registers of a signature; a register keeps the earliest.  Two registers
agree with the probability Jaccard similarity of the documents.  A second signature gives all
shingles the same weight, so that its registers agree with the Jaccard similarity of the sets,
however often one text repeats a passage.  Documents that agree in a whole band of either are
candidates, and those whose shingle sets have a Jaccard similarity of 0.8 or more are linked.

Large groups of copies are never compared pair by pair.  Equal texts become one node first.
Nodes that share too few shingles with any other for a link leave next.  In each bucket of
a band, the rest are compared with the most typical node, and those that this leaves apart
with the next most typical ones.  Copies differ from each other more than from what they
were copied from, and that, or what is closest to it, meets the others in most buckets.
Whatever is then still in different classes of one bucket is compared pair by pair, but for
pairs whose parity bits differ in more places than similar sets can.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vigil.llm.texts import mix, prepare_workers, read_table, releasing, shingle_hashes
from vigil.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares no band of equal weights with probability (1 - 0.8 ** 5) ** 25, or 0.00005.
BANDS, BAND_ROWS = 25, 5
REGISTERS = 128
# Nodes apart from a bucket's leader meet so many others first, the most typical ones.
PARTNERS = 32
# Each shingle of a set flips one of so many 64-bit words' bits.
PARITY_WORDS = 16
# Size of the table of hashed candidate ids that every task gets.
SLOTS = 1 << 18

_ONE, _ODD = np.uint64(1), np.uint64(0x9E3779B97F4A7C15)


def prob_min_hash(shingles: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """For each register, the shingle whose arrival is the earliest.

    Each shingle arrives again and again, after exponential waits that shorten with its
    rate, each time at a random register.  Shingles take turns; one drops out when its
    next arrival is later than those that all registers have.
    """
    times, names = np.full(REGISTERS, np.inf), np.zeros(REGISTERS, np.uint64)
    clocks, turn = np.zeros(len(shingles)), 0
    while len(shingles):
        arrivals = max(1, 2 * REGISTERS // len(shingles))
        turns = np.arange(turn, turn + arrivals, dtype=np.uint64)
        random = mix(shingles[:, None] + (turns + _ONE) * _ODD)
        waits = -np.log(((random >> np.uint64(11)) + 0.5) / 2.0 ** 53) / rates[:, None]
        at = clocks[:, None] + np.cumsum(waits, axis=1)
        register = (random & np.uint64(REGISTERS - 1)).astype(np.int64)
        early = at < times[register]
        order = np.argsort(-at[early], kind="stable")
        # Of several assignments to a register the last, the earliest arrival, remains.
        times[register[early][order]] = at[early][order]
        names[register[early][order]] = np.broadcast_to(shingles[:, None], at.shape)[early][order]
        clocks, turn = at[:, -1], turn + arrivals
        active = clocks < times.max()
        shingles, rates, clocks = shingles[active], rates[active], clocks[active]
    return names


def band_hashes(signature: np.ndarray) -> np.ndarray:
    rows = signature[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        bands = mix(bands * _ODD + rows[:, i])
    return bands


def sketch(text: str | None) -> tuple[int, int, list[int]]:
    """Hash of the text's set of shingles, the size of the set, and the hashes of its bands.

    Both signatures are the same for a text that repeats no shingle, and share most bands
    for one that repeats few.
    """
    shingles, counts = np.unique(shingle_hashes(text, SHINGLE_WORDS), return_counts=True)
    node = np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)
    if not len(shingles):
        return node, 0, []
    bands = band_hashes(prob_min_hash(shingles, np.ones(len(shingles))))
    if counts.max() > 1:
        # Repeats count less and less, as near copies are judged by their sets of shingles.
        bands = np.union1d(bands, band_hashes(prob_min_hash(shingles, 1 + np.log(counts))))
    return node, len(shingles), bands.astype(np.int64).tolist()


def sketch_column(text: Column) -> Column:
    @F.pandas_udf("node long, shingles int, bands array<long>")
    @releasing
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(map(sketch, texts), columns=["node", "shingles", "bands"])

    return sketches(text)


def parity(shingles: np.ndarray) -> list[int]:
    """Bits that tell whether an odd number of shingles falls on each.

    Two sets differ in at least as many shingles as their bits differ in places.
    """
    bits = 64 * PARITY_WORDS
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64).tolist()


def shingle_set_column(text: Column) -> Column:
    @F.pandas_udf("node long, content array<long>, parity array<long>")
    @releasing
    def contents(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [np.unique(shingle_hashes(text, SHINGLE_WORDS)) for text in texts]
            nodes = [np.uint64(xxh3_64_intdigest(one.tobytes())).astype(np.int64) for one in sets]
            yield pd.DataFrame({"node": nodes, "content": [one.view(np.int64) for one in sets],
                                "parity": [parity(one) for one in sets]})

    return contents(text)


def linked(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Those pairs ``a``, ``b`` of nodes whose shingle sets are similar enough."""
    one = contents.select(F.col("node").alias("a"), F.col("content").alias("content_a"))
    other = contents.select(F.col("node").alias("b"), F.col("content").alias("content_b"))
    common = F.size(F.array_intersect("content_a", "content_b"))
    return (pairs.join(one, "a").join(other, "b")
            .where(common >= SIMILARITY * (F.size("content_a") + F.size("content_b") - common)).select("a", "b"))


def between_classes(placed: DataFrame, partners: DataFrame, similar: Column | bool = True) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that share a bucket but no class.

    One is outside the class of the bucket's leader, the other is one of ``partners``.
    ``similar`` is a further condition on the columns of ``partners`` and those of the first
    node, which end in ``_a``.
    """
    leading = placed.where("node = leader").select("bucket", F.col("class").alias("leading"))
    apart = placed.join(leading, "bucket").where("class <> leading").drop("leading", "leader")
    apart = apart.select("bucket", *(F.col(c).alias(f"{c}_a") for c in apart.columns if c != "bucket"))
    close = F.least("shingles_a", "shingles") >= SIMILARITY * F.greatest("shingles_a", "shingles")
    return apart.join(partners, "bucket").where((F.col("class") != F.col("class_a")) & close & similar).select(
        F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct()


def similar_parity() -> Column:
    """Whether the parity bits leave it possible that two sets are similar enough."""
    places = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_a")[i])) for i in range(PARITY_WORDS)))
    return places <= (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("shingles") + F.col("shingles_a")) + 1e-6


def all_stars(edges: DataFrame) -> bool:
    """Whether each ``a`` has one edge, to a ``b`` that is no edge's ``a``."""
    ends = edges.selectExpr("a as node", "1 as up", "0 as down").union(edges.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node that links ``a``, ``b`` connect it to.

    Each round ties all neighbours of a node to the smallest of them, first the larger
    neighbours and then the smaller ones, until every class is a star.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not all_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = cut_lineage(smaller.select("e.*").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).union(edges.select("b", "b").distinct())


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after further ``links``, which may name nodes that had no class."""
    new = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes, "node", "left_anti")
    classes = cut_lineage(classes.union(new.select("node", "node")), "classes-so-far")
    of_a, of_b = (classes.select(F.col("node").alias(end), F.col("class").alias(f"class_{end}")) for end in "ab")
    between = links.join(of_a, "a").join(of_b, "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    merged = connected_classes(between).select(F.col("node").alias("class"), F.col("class").alias("into"))
    return classes.join(merged, "class", "left").select("node", F.coalesce("into", "class").alias("class"))


def with_leader(members: DataFrame) -> DataFrame:
    """Add each bucket's ``leader``: the node that meets the most others over all its buckets."""
    # Most buckets hold one node. Members are shuffled once, to be counted and to be joined with the counts.
    members = members.repartition("bucket")
    sizes = members.groupBy("bucket").agg(F.count("node").alias("size"), F.min("shingles").alias("least"))
    members = cut_lineage(members.join(sizes.where("size > 1"), "bucket"), "shared-buckets")
    met = members.groupBy("node").agg(F.sum("size").alias("met"), F.min("least").alias("smallest"))
    members = members.drop("least").join(met, "node")
    leaders = members.groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("leader"))
    return members.join(leaders, "bucket")


def text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def document_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates that each row of ``docs`` belongs to.

    Returns the id, ``class_id`` (the smallest id in the class), ``class`` (a number that
    tells classes apart even without ids) and ``text_hash``, by which rows that share an id
    can be told apart.  A row without near-duplicates is a class of its own.  Texts of
    fewer than five words count as one shingle.  Null, empty and blank texts are copies of
    each other.  Repeated rows stay, in one class.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(texts.select("id", text_hash("text").alias("text_hash"), sketch_column(F.col("text")).alias("s"))
                           .select("id", "text_hash", "s.*"), "sketches")
    # A node's text is found again by id and hash: ids may be null, and copies share their hash.
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    nodes = cut_lineage(sketches.groupBy("node").agg(
        F.min(row).alias("row"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")).select(
            "node", "row.id", "row.text_hash", "shingles", "bands"), "nodes")
    members = cut_lineage(with_leader(nodes.select("node", "shingles", F.explode("bands").alias("bucket"))), "members")

    candidates = members.groupBy("node").agg(F.first("smallest").alias("smallest"))
    candidates = cut_lineage(nodes.select("node", "id", "text_hash").join(candidates, "node"), "candidates")
    # Texts that cannot be candidates leave before the join: a table of at most SLOTS rows tells.
    slot = F.pmod(F.xxhash64("id", "text_hash"), F.lit(SLOTS))
    rows = candidates.select("id", "text_hash", F.lit(True).alias("is_candidate")).distinct()
    possible = texts.withColumn("text_hash", text_hash("text")).withColumn("slot", slot).join(
        F.broadcast(rows.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    same = possible["id"].eqNullSafe(rows["id"]) & (possible["text_hash"] == rows["text_hash"])
    contents = possible.join(rows, same).select(
        shingle_set_column(F.when(F.col("is_candidate"), F.col("text"))).alias("s")).select("s.*").dropDuplicates(["node"])
    contents = cut_lineage(contents.join(candidates.select("node", "smallest"), "node"), "contents")
    # A link needs a partner that shares enough shingles; those found nowhere else are not shared.
    shared = contents.select("node", F.explode("content").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
    own = shared.where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    size, common = F.size("content"), F.size("content") - F.coalesce("own", F.lit(0))
    partner = F.greatest(F.col("smallest"), F.ceil(size * SIMILARITY))
    possible = common >= SIMILARITY * (size + partner - F.least(common, partner))
    linkable = cut_lineage(contents.join(own, "node", "left").where(possible).select("node"), "linkable")

    members = cut_lineage(with_leader(members.select("bucket", "node", "shingles").join(linkable, "node")), "linkable-members")
    to_leader = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    classes = connected_classes(linked(to_leader, contents))

    # Nodes that are apart from their bucket's leader may still be linked to others there.
    def placed_in(classes: DataFrame, members: DataFrame) -> DataFrame:
        return members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))

    typical = Window.partitionBy("bucket").orderBy(F.desc("met"), "node")
    placed = cut_lineage(placed_in(classes, members.select("bucket", "node", "leader", "met", "shingles")), "placed")
    partners = placed.withColumn("place", F.row_number().over(typical)).where(F.col("place") <= PARTNERS)
    more = cut_lineage(linked(between_classes(placed, partners), contents), "partner-links")
    classes = joined_classes(classes, more)

    # Larger buckets may hold links between nodes of which neither is typical.
    large = members.where(F.col("size") > PARTNERS).select("bucket", "node", "leader", "shingles")
    placed = cut_lineage(placed_in(classes, large).join(contents.select("node", "parity"), "node"), "placed-last")
    more = cut_lineage(linked(between_classes(placed, placed, similar_parity()), contents), "last-links")
    if not more.isEmpty():
        classes = joined_classes(classes, more)

    placed = nodes.select("node", "id").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    first = placed.groupBy("class").agg(F.min("id").alias("class_id"))
    named = placed.join(first, "class").select("node", "class_id", "class")
    return sketches.select("id", "text_hash", "node").join(named, "node").select(
        F.col("id").alias(id_col), "class_id", "class", "text_hash")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every class of near-duplicates, the one with the smallest id, with all its columns."""
    keys = [id_col, "text_hash"]
    rows = cut_lineage(document_classes(docs, id_col, text_col).groupBy("class", *keys).agg(
        F.count(F.lit(1)).alias("copies")), "classes")
    row = F.struct(*keys)
    first = rows.groupBy("class").agg(F.min(row).alias("first"))
    judged = cut_lineage(rows.join(first, "class").select(*keys, "copies", (row == F.col("first")).alias("kept")), "judged")

    def listed(docs: DataFrame, keys_: DataFrame, how: str) -> DataFrame:
        named = keys_.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
        return docs.join(named, F.col(id_col).eqNullSafe(F.col("_id")) & (text_hash(text_col) == F.col("_hash")), how)

    kept = listed(docs, judged.where("not kept"), "left_anti")
    repeated = judged.where("kept and copies > 1")
    if repeated.isEmpty():
        return kept
    again = listed(kept, repeated, "left_semi").withColumn("_hash", text_hash(text_col)).dropDuplicates([id_col, "_hash"])
    return listed(kept, repeated, "left_anti").unionByName(again.drop("_hash"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    docs = read_table(spark, folder, "documents")
    return document_classes(docs).select("doc_id", "class_id")
