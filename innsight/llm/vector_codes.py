"""Short codes for vectors: each part of a vector becomes the number of a similar codebook entry.

Vectors are cut into equal parts, and every part position has its own codebook, which
starts as parts of the vectors with the smallest ids and improves in a few rounds: parts
go to their nearest entry, and entries move to the mean of their parts.

The nearest entry is found by equal-average search.  Entries are sorted by the sum of their
components.  Starting at the part's own sum, the search goes outward in both directions
and ends where the squared gap between the sums, over the number of components, exceeds
the best distance so far, as no entry from there on can be nearer.

Components are whole numbers, so results don't depend on how vectors are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import checkpoint_root

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
SAFE = 2**30
"""Components up to this, over the components of a part, can be squared and added up as longs."""


def exact(whole: np.ndarray) -> np.ndarray:
    """Vectors' whole numbers as longs if these can't overflow in a search, else as unbounded integers."""
    if not whole.size or max(whole.max(), -whole.min()) * whole.shape[-1] <= SAFE:
        return whole.astype(np.int64)
    return np.vectorize(int, otypes=[object])(whole)


def parts_of(vectors: pd.Series, parts: int) -> np.ndarray:
    """Whole components by part, vector and place."""
    whole = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE)
    return exact(whole.reshape(len(whole), parts, -1).transpose(1, 0, 2))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry, the lowest among equals, and its squared distance."""
    sums, own = entries.sum(1), parts.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, width = sums[order], parts.shape[1]
    found = np.full(len(parts), len(entries))
    best = np.full(len(parts), -1, np.result_type(parts, entries))  # below 0: none yet
    above, every = np.searchsorted(sums, own), np.arange(len(parts))
    ways = [(above, every, 1), (above - 1, every, -1)]
    while ways:
        further = []
        for at, rows, side in ways:
            inside = (at >= 0) & (at < len(entries))
            at, rows = at[inside], rows[inside]
            gap = sums[at] - own[rows]
            near = (best[rows] < 0) | (gap * gap <= best[rows] * width)
            at, rows = at[near], rows[near]
            entry = order[at]
            apart = parts[rows] - entries[entry]
            distance = (apart * apart).sum(1)
            better = (best[rows] < 0) | (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            if len(rows):
                further.append((at + side, rows, side))
        ways = further
    return found, best


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay.

    Tasks add up their parts by entry, so that only numbers per entry reach the driver.
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, (own, entries) in enumerate(zip(parts_of(batch["embedding"], len(codebooks)), codebooks)):
                found, _ = nearest_entries(own, entries)
                order = np.argsort(found, kind="stable")
                used, begins, n = np.unique(found[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(own[order], begins, 0).tolist()
                yield pd.DataFrame({"part": part, "entry": used, "n": n, "sums": [[str(x) for x in row] for row in sums]})

    parts = vectors.select("embedding").mapInPandas(summed, "part int, entry int, n long, sums array<string>")
    each = parts.select("part", "entry", "n", F.posexplode("sums").alias("place", "x"))
    totals = each.groupBy("part", "entry", "place").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("x"), F.sum("n").alias("n"))
    means = codebooks.astype(object)
    for row in totals.collect():
        means[row["part"], row["entry"], row["place"]] = int(row["x"]) // row["n"]
    return exact(means)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and place, for ``vectors`` of one length."""
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toPandas()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = parts_of(first["embedding"], parts)
    for _ in range(rounds):
        codebooks = improved(vectors, codebooks)
    return codebooks


def code_of(codebooks: np.ndarray, vector: Column | str = "embedding") -> Column:
    """Struct of ``code``, two hexadecimal digits per part, and ``error``, the squared distance from what it stands for."""

    @F.pandas_udf("code string, error decimal(38,0)")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        nearest = [nearest_entries(*pair) for pair in zip(parts_of(vectors, len(codebooks)), codebooks)]
        codes = ["".join(f"{entry:02x}" for entry in row) for row in zip(*(found.tolist() for found, _ in nearest))]
        errors = [Decimal(sum(row)) for row in zip(*(best.tolist() for _, best in nearest))]
        return pd.DataFrame({"code": codes, "error": errors})

    return coded(vector)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector, and the codebooks' digest.

    Vectors that are null or have null or infinite components are left out.  The first
    vector that can be cut into equal parts sets the length; vectors of another length
    have no code and no error.  Repeated rows count each time; other columns play no part.
    """
    checkpoint_root(embeddings.sparkSession)
    kept = embeddings.select("vec_id", "label", "embedding").filter(usable(F.col("embedding")))
    length = F.size("embedding")
    first = kept.filter((length > 0) & (length % parts == 0)).orderBy(F.asc_nulls_last("vec_id"), "embedding").select(
        length.alias("n")).first()
    fits = length == (first["n"] if first else -1)
    codebooks = learn_codebooks(kept.filter(fits), parts, entries, rounds)
    coded = kept.filter(fits).select("vec_id", "label", code_of(codebooks).alias("c")).select("vec_id", "label", "c.*")
    others = kept.filter(~fits).select("vec_id", "label")
    return coded.unionByName(others, allowMissingColumns=True).withColumn(
        "codebooks_sha256", F.lit(codebooks_digest(codebooks))).checkpoint()


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of errors over all vectors with the same label; null labels are alike."""
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
