"""Near-duplicate documents by SimHash and a self-join of binary tries.

A document's fingerprint has 64 bits, each the majority vote of the hashes of its
shingles.  Documents link if their fingerprints differ in few bits, and connected
documents form a group.

Equal fingerprints are one to begin with.  Two that differ in at most ``d`` bits
agree on one of ``d + 1`` blocks of bits, so fingerprints meet by block.  Each meeting
is a binary trie, joined with itself: pairs of nodes go down together, add up the bits
in which they differ, and end when these exceed the limit.  Many tries are walked at
once with numpy.

Thousands of varied copies of one text can share a block.  Such a crowd is linked
without listing its pairs: fingerprints at most two bits apart both lie within one bit
of a common value, so each is dealt to the 65 values around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CROWD = 1000
"""Fingerprints in one block beyond which they are linked through common neighbours."""


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    import xxhash

    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(begins, ends[size - 1:].tolist()) if len(words) > size else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at: at + (1 << 15)]
        votes += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long; a null text has no words."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return documents.select("doc_id", bits(F.coalesce("text", F.lit(""))).alias("bits"))


def close_pairs(values: np.ndarray, tries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values of the same trie that differ in at most ``limit`` bits.

    ``values`` (unsigned) are distinct and sorted within each trie; ``tries`` holds
    where each trie begins, and the end.  A node is a range of positions.
    """
    a, a_end = tries[:-1], tries[1:]
    b, b_end, apart = a, a_end, np.zeros(len(a), np.int8)
    for bit in range(63, -1, -1):
        zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        within = a == b  # a node with itself: take the pair of its two halves once
        moves = [(a, a_mid, b, b_mid, apart, True), (a_mid, a_end, b_mid, b_end, apart, True),
                 (a, a_mid, b_mid, b_end, apart + 1, True), (a_mid, a_end, b, b_mid, apart + 1, ~within)]
        kept = []
        for a0, a1, b0, b1, d, once in moves:
            keep = (a1 > a0) & (b1 > b0) & (d <= limit) & once & ~((a0 == b0) & (a1 - a0 == 1))
            kept.append([x[keep] for x in (a0, a1, b0, b1, d)])
        a, a_end, b, b_end, apart = map(np.concatenate, zip(*kept))
    return a, b


def star_links(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links' components as links from each value to one of its component."""
    root = np.arange(len(values))
    while len(left):
        least = np.minimum(root[left], root[right])
        if (root[left] == least).all() and (root[right] == least).all():
            break
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
    member = np.flatnonzero(root != np.arange(len(values)))
    return values[member], values[root[member]]


def trie_links(groups: DataFrame, limit: int) -> DataFrame:
    """Links ``u``, ``v`` within each array of fingerprints ``members``."""

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = [np.sort(np.asarray(m, np.int64).view(np.uint64)) for m in batch["members"]]
            if members:
                values = np.concatenate(members)
                tries = np.cumsum([0, *map(len, members)])
                u, v = star_links(values, *close_pairs(values, tries, limit))
                yield pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    return groups.select("members").mapInPandas(joined, "u long, v long")


def crowd_links(crowd: DataFrame) -> DataFrame:
    """Links between fingerprints ``bits`` at most two bits apart, through common neighbours."""
    around = F.expr("concat(array(bits), transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)))")
    near = crowd.select("bits", F.explode(around).alias("value"))
    first = near.groupBy("value").agg(F.min("bits").alias("v"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return near.join(first, "value").filter("bits <> v").select(F.col("bits").alias("u"), "v").distinct()


def fingerprint_links(distinct: DataFrame, limit: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct fingerprints ``bits`` at most ``limit`` (up to 2) bits apart."""
    if not 0 <= limit <= 2:
        raise ValueError("limit must be 0, 1 or 2")
    edges = [round(64 * k / (limit + 1)) for k in range(limit + 2)]
    blocks = F.array(*(F.struct(F.lit(k).alias("block"), F.expr(f"shiftrightunsigned(shiftleft(bits, {64 - high}), "
                                                                f"{64 - high + low})").alias("value"))
                       for k, (low, high) in enumerate(zip(edges, edges[1:]))))
    met = distinct.select("bits", F.explode(blocks).alias("b")).select("bits", "b.*")
    sizes = met.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = met.join(sizes, ["block", "value"])
    tries = met.filter(F.col("n") <= CROWD).groupBy("block", "value").agg(F.collect_list("bits").alias("members"))
    links = trie_links(tries, limit)
    if limit < 2:
        crowded = met.filter(F.col("n") > CROWD).groupBy("block", "value").agg(F.collect_list("bits").alias("members"))
        return links.unionByName(trie_links(crowded, limit))
    return links.unionByName(crowd_links(met.filter(F.col("n") > CROWD).select("bits").distinct()))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node of ``links``.

    Each round hangs every node's larger neighbours, then its smaller ones, under its
    least neighbour, until each component is a star.  Links stay in the cluster; every
    round's links are checkpointed, so a lost executor costs one round at most.
    """
    def pointed(rows: DataFrame) -> DataFrame:
        least = rows.groupBy("u").agg(F.min("v").alias("m"))
        return rows.join(least, "u")

    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v")
    links = links.distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = pointed(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = pointed(large).select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(
            F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").filter("u <> v")
        links = small.distinct().checkpoint()
        total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        now = links.agg(F.count(F.lit(1)), total).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = now


def near_duplicate_groups(documents: DataFrame, size: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    document's own included.  Documents without words have fingerprint 0 and link like
    any other.  Repeated rows fall into one group; a group whose ids are all null has
    the id null; other columns play no part.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents, size).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected(fingerprint_links(distinct.select("bits"), limit)).withColumnRenamed("node", "bits")
    linked = distinct.join(roots, "bits")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    found = linked.join(groups, "root").select("bits", "group_id")
    ids = distinct.join(found, "bits", "left").select("bits", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
