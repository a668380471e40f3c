"""Exact duplicates through a minimal perfect hash over known digests.

The index of a corpus has one row per bucket of about a hundred digests.  Within a
bucket, small groups of digests each have a pilot number that sends all of them to
free slots, so every slot is taken.  A slot holds the full digest and which document
stays.  Looking up a document takes one join by bucket; its digest is compared with
the slot's, byte by byte, since a digest that is not in the index also leads to some
slot.  Documents that no known digest matches are grouped among themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import checkpoint_root

BUCKET_DIGESTS = 100
GROUP_DIGESTS = 3
BUCKET_SEED, GROUP_SEED = -1, -2


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text in which each run of white space is one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def place(digest: str | Column, seed: int | Column, size: int | Column) -> Column:
    """One of ``size`` places, by a hash of the digest and a seed."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.pmod(F.xxhash64(digest, seed), size if isinstance(size, Column) else F.lit(size)).cast("int")


def place_of(digest: bytes, seed: int, size: int) -> int:
    """The same as :func:`place`, for one digest in Python."""
    import xxhash

    value = xxhash.xxh64_intdigest(seed.to_bytes(4, "little", signed=True), xxhash.xxh64_intdigest(digest, 42))
    return (value - (value >> 63 << 64)) % size


def perfect_hash(digests: list[bytes]) -> tuple[list[int], list[int]]:
    """Pilots by group, and for each slot the position of its digest in ``digests``."""
    size = len(digests)
    groups: list[list[int]] = [[] for _ in range(math.ceil(size / GROUP_DIGESTS))]
    for i, digest in enumerate(digests):
        groups[place_of(digest, GROUP_SEED, len(groups))].append(i)
    pilots, slots = [0] * len(groups), [-1] * size
    for g in sorted(range(len(groups)), key=lambda g: -len(groups[g])):
        while groups[g]:
            wanted = [place_of(digests[i], pilots[g], size) for i in groups[g]]
            if len(set(wanted)) == len(wanted) and all(slots[s] < 0 for s in wanted):
                for i, s in zip(groups[g], wanted):
                    slots[s] = i
                break
            pilots[g] += 1
    return pilots, slots


def digest_index(known: DataFrame) -> DataFrame:
    """Index rows over ``known`` (``doc_id``, ``digest``): of equal digests the smallest id stays."""
    distinct = known.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    buckets = math.ceil(distinct.count() / BUCKET_DIGESTS) or 1
    members = F.sort_array(F.collect_list(F.struct("digest", "keep_id", "n"))).alias("m")
    grouped = distinct.groupBy(place("digest", BUCKET_SEED, buckets).alias("bucket")).agg(members)

    @F.pandas_udf("pilots array<int>, slots array<int>")
    def hashed(digests: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([perfect_hash(list(d)) for d in digests], columns=["pilots", "slots"])

    taken = F.transform("h.slots", lambda i: F.get("m", i))
    return grouped.withColumn("h", hashed("m.digest")).select(
        "bucket", F.lit(buckets).alias("buckets"), "h.pilots", taken.alias("slots"))


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``digests`` with ``keep_id`` and ``n`` of the slot that holds the same digest, else null.

    A digest shared by a large part of all rows makes one large join partition, which
    adaptive execution splits.
    """
    buckets = index.agg(F.max("buckets")).first()[0] or 1
    joined = digests.withColumn("bucket", place("digest", BUCKET_SEED, buckets)).join(index.drop("buckets"), "bucket", "left")
    pilot = F.get("pilots", place("digest", GROUP_SEED, F.size("pilots")))
    slot = F.get("slots", place("digest", pilot, F.size("slots")))
    same = slot["digest"] == F.col("digest")
    return joined.select("doc_id", "digest", F.when(same, slot).alias("found")).select(
        "doc_id", "digest", F.col("found.digest").isNotNull().alias("known"), "found.keep_id", "found.n")


def exact_duplicates(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """For every document, which one stays of those with the same text.

    ``history`` holds documents already accepted; without it, the documents
    themselves are indexed.  ``group_size`` counts the rows with this text in what was
    indexed, or among the new documents if it was not there.  Rows that repeat the id
    that stays are all marked as kept.  A group with null ids only is kept whole and has
    the ``keep_id`` null.  Other columns play no part.
    """
    checkpoint_root(documents.sparkSession)
    digests = documents.select("doc_id", text_digest().alias("digest")).checkpoint()
    known = digests if history is None else history.select("doc_id", text_digest().alias("digest"))
    found = look_up(digests, digest_index(known).checkpoint())
    if history is not None:
        found = found.checkpoint()
        new = found.filter("not known").select("doc_id", "digest")
        firsts = new.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
        found = found.filter("known").drop("known").unionByName(new.join(firsts, "digest"))
    return found.select("doc_id", "keep_id", F.col("n").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
