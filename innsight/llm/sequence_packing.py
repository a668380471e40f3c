"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are encoded, ended by a separator, and cut only where they exceed a
sequence.  What does not fill a sequence by itself is dealt at random into shards
of a few thousand pieces.  Each shard is solved on several islands.  An island
keeps a population of packings; a child takes whole well-filled sequences of one
parent, drops the sequences of the other that hold the same pieces, and puts their
displaced pieces where they fit best.  Between epochs each island's best packing
moves to the next island, and in the end the best packing of the shard counts.  An
island rests once it needs no more sequences than the sum of lengths asks for.
"""

from __future__ import annotations

import math
import random
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.vocabulary import library_encoder, vocabulary_path
from innsight.session import checkpoint_root

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
SHARD_PIECES = 4000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def cut(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first can be shorter than ``limit``."""
    head = n_tokens % limit or limit
    return [(0, min(head, n_tokens)), *((at, limit) for at in range(head, n_tokens, limit))]


def token_pieces(documents: DataFrame, limit: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every document, with a checksum of each piece's ids; null counts as empty."""

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end = library_encoder(vocabulary_path(vocabulary)), array("I", [SEPARATOR]).tobytes()
        for batch in batches:
            found = []
            for text in batch:
                ids = encoder.bytes_of(text) + end
                found.append([{"piece": i, "start": start, "length": length,
                               "ids_crc32": zlib.crc32(ids[4 * start: 4 * (start + length)])}
                              for i, (start, length) in enumerate(cut(len(ids) // 4, limit))])
            yield pd.Series(found)

    found = pieces(F.coalesce("text", F.lit(""))).alias("found")
    # Every document has a piece.  A plain inline would filter for that first, encoding all texts once more.
    return documents.select("doc_id", found).select("doc_id", F.inline_outer("found"))


def best_fit(items: list[int], lengths: list[int], bins: list[list[int]], limit: int) -> list[list[int]]:
    """Put items, longest first, into the fullest of ``bins`` that has room, else into a new one."""
    room = sorted((limit - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            bins.append([i])
            insort(room, (limit - lengths[i], len(bins) - 1))
        else:
            left, k = room.pop(at)
            bins[k].append(i)
            insort(room, (left - lengths[i], k))
    return bins


def crossover(giver: list[list[int]], taker: list[list[int]], lengths: list[int], limit: int,
              rng: random.Random) -> list[list[int]]:
    """A child with some of the giver's fullest sequences, whole, and the taker's others."""
    ranked = sorted(giver, key=lambda b: -sum(lengths[i] for i in b))
    well_filled = ranked[: max(1, len(ranked) // 2)]
    given = rng.sample(well_filled, max(1, len(well_filled) // 3))
    taken = {i for b in given for i in b}
    kept = [list(b) for b in taker if taken.isdisjoint(b)]
    displaced = [i for b in taker if not taken.isdisjoint(b) for i in b if i not in taken]
    return best_fit(displaced, lengths, [list(b) for b in given] + kept, limit)


def evolve(population: list[list[list[int]]], lengths: list[int], limit: int, generations: int,
           rng: random.Random) -> list[list[int]]:
    """The best packing after some generations: fewest sequences, then the most uneven fill."""
    least = math.ceil(sum(lengths) / limit)

    def cost(packing: list[list[int]]) -> tuple[int, float]:
        return len(packing), -sum(sum(lengths[i] for i in b) ** 2 for b in packing)

    if min(map(len, population)) <= least:
        return min(population, key=len)
    ranked = sorted(((cost(p), p) for p in population), key=lambda c: c[0])
    for _ in range(generations):
        if len(ranked[0][1]) <= least:
            break
        giver, taker = rng.sample(ranked, 2) if len(ranked) > 1 else ranked * 2
        child = crossover(giver[1], taker[1], lengths, limit, rng)
        ranked = sorted([*ranked, (cost(child), child)], key=lambda c: c[0])[:6]
    return ranked[0][1]


def island(lengths: list[int], elites: list[list[int]], limit: int, seed: int) -> list[int]:
    """One epoch on an island; packings come and go as the sequence number of each piece."""
    rng = random.Random(seed)
    population = []
    for places in elites:
        bins: dict[int, list[int]] = {}
        for i, k in enumerate(places):
            bins.setdefault(k, []).append(i)
        population.append(list(bins.values()))
    if not population:
        population = [best_fit(list(range(len(lengths))), lengths, [], limit)]
    least = math.ceil(sum(lengths) / limit)
    while min(map(len, population)) > least and len(population) < 4:
        # Newcomers start from random sequences of a packing and best-fit the rest.
        kept = rng.sample(population[0], len(population[0]) // 2)
        inside = {i for b in kept for i in b}
        rest = [i for i in range(len(lengths)) if i not in inside]
        alone = rng.sample(rest, min(len(rest), len(kept) // 4))
        population.append(best_fit([i for i in rest if i not in set(alone)], lengths,
                                   [list(b) for b in kept] + [[i] for i in alone], limit))
    places = [0] * len(lengths)
    for k, b in enumerate(evolve(population, lengths, limit, GENERATIONS, rng)):
        for i in b:
            places[i] = k
    return places


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Pieces of full length are sequences by themselves.  The rest go to shards whose
    number follows the number of pieces, so a shard stays small however large the
    input or a single document is.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    full, rest = (pieces.filter(c) for c in (F.col("length") >= limit, F.col("length") < limit))
    alone = full.withColumns({"sequence_id": F.monotonically_increasing_id() * 2 + 1, "offset": F.lit(0).cast("long")})
    shards = math.ceil(rest.count() / SHARD_PIECES) or 1
    item = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    state = (
        rest.groupBy(F.pmod(F.xxhash64("doc_id", "ids_crc32", F.lit(7)), F.lit(shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .select("shard", "items", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                F.array().cast("array<array<int>>").alias("elites"))
    )

    @F.pandas_udf("array<int>")
    def epoch(lengths: pd.Series, elites: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([island(list(map(int, a)), [list(map(int, e)) for e in b], limit, int(s))
                          for a, b, s in zip(lengths, elites, seed)])

    for k in range(EPOCHS):
        best = state.select("shard", "island", "items", epoch(
            F.col("items.length"), "elites", F.xxhash64("shard", "island", F.lit(k))).alias("best"))
        # Every island keeps its best packing and gets its neighbour's.
        moved = F.explode(F.array(F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island")
        if k + 1 < EPOCHS:
            state = (best.select("shard", "items", "best", moved).groupBy("shard", "island")
                     .agg(F.first("items").alias("items"), F.sort_array(F.collect_list("best")).alias("elites")))
    solved = best.groupBy("shard").agg(F.min_by(F.struct("items", "best"), F.struct(F.array_max("best"), "island")).alias("s"))
    placed = solved.select("shard", F.posexplode(F.arrays_zip("s.items", "s.best")).alias("place", "s"))
    placed = placed.select("s.items.*", "place", ((F.shiftleft(F.col("shard").cast("long"), 24) + F.col("s.best")) * 2)
                           .alias("sequence_id"))
    before = "sum(length) over (partition by sequence_id order by place rows unbounded preceding) - length"
    packed = placed.withColumn("offset", F.expr(before))
    return packed.select(*columns, "sequence_id", "offset").unionByName(alone)


def pack_documents(documents: DataFrame, limit: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Pack whole documents into as few sequences of ``limit`` tokens as can be found.

    Returns a row per piece: its document, place in the document, checksum, sequence
    and offset there.  Repeated rows are packed each for itself; other columns play no
    part; no documents give no rows.
    """
    checkpoint_root(documents.sparkSession)
    return pack_pieces(token_pieces(documents, limit, vocabulary).checkpoint(), limit)
