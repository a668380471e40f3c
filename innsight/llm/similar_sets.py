"""Near-duplicate documents by the similarity of their sets of word pairs, with MinHash signatures.

Documents link if their sets share at least ``SIMILARITY`` percent of their union, and
connected documents form a group.

Each set has a signature of ``CHUNKS * WIDTH`` symbols of a few bits; the more alike two
sets are, the fewer symbols differ.  Signatures are cut into chunks, and two that differ
in fewer than twice as many symbols as there are chunks agree on some chunk but for one
symbol.  So every chunk is stored once without each of its symbols, and all pairs below
that distance meet under a common key.

Sets that meet are compared by parity: a set's elements switch bits on and off, so two
sets differ in at least as many elements as their bits do.  That rules pairs out without
error.  The others are confirmed on the full sets, in steps that keep pairs few in large groups:

1. Every set is compared under one key only, the one it shares with most others.
2. Under all keys, the groups so found are linked with as few pairs as could connect them.  A set
   that shares many keys with a group meets it once as a whole, and each set goes to one cell of
   such a place.  Large places are dealt anew while that leaves far fewer sets outside their main group.
3. All other pairs of the groups still apart are tried.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.near_duplicates import connected
from innsight.session import checkpoint_root

SHINGLE_WORDS = 2
SIMILARITY = 80
CHUNKS, WIDTH, SYMBOL_BITS = 8, 5, 12
"""Pairs that differ in up to 15 of the 40 symbols are sure to meet; at a similarity of 80 %, 8 differ on average."""
CELL = 1024
"""Sets under one key are dealt to cells of about this size, and each two cells meet in a task."""
CLEAR = 0.9
"""Part of the allowed difference up to which parity makes a link all but certain."""

MULTIPLIERS = np.random.default_rng(5).integers(0, 2**63, CHUNKS * WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    import xxhash

    words = text.encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k: len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(elements: np.ndarray) -> bytes:
    """Symbols of a set, each a few bits of its least hash."""
    least = np.full(len(MULTIPLIERS), 2**64 - 1, np.uint64)
    for at in range(0, len(elements), 1 << 13):
        least = np.minimum(least, (elements[at: at + (1 << 13), None] * MULTIPLIERS).min(0))
    return ((least >> np.uint64(20)) & np.uint64(2**SYMBOL_BITS - 1)).astype(np.uint16).tobytes()


def meeting_keys(signatures: pd.Series) -> pd.Series:
    """Keys under which each signature meets others: each chunk without one of its symbols."""
    symbols = np.frombuffer(b"".join(signatures), np.uint16).astype(np.int64).reshape(-1, CHUNKS, WIDTH)
    keys = np.empty(symbols.shape, np.int64)
    for left_out in range(WIDTH):
        key = np.arange(CHUNKS) * WIDTH + left_out
        for place in range(WIDTH):
            if place != left_out:
                key = (key << SYMBOL_BITS) | symbols[:, :, place]
        keys[:, :, left_out] = key
    return pd.Series(list(keys.reshape(len(keys), CHUNKS * WIDTH)), dtype=object)


def parity(elements: np.ndarray) -> bytes:
    """Bits that each element switches, eight per element or more in sets of usual size."""
    bits = 1 << min(max((8 * len(elements) - 1).bit_length(), 8), 16)
    switched = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((switched & 1).astype(bool)).tobytes()


def written(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, written to a new folder and read back, so that later joins are planned by their true size."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def sketched(documents: DataFrame, size: int) -> DataFrame:
    """``documents`` with the size, digest, signature and parity of each text's set."""
    import xxhash

    @F.pandas_udf("n_shingles long, digest binary, signature binary, parity binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingle_set(text, size)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found), parity(found))
                            if len(found) else (0, None, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "parity"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("*", sketch("text").alias("s")).select("doc_id", "text", "s.*")


def likely_links(sizes: np.ndarray, bits: list[bytes], groups: np.ndarray, similarity: int,
                 clear: float | None) -> list[tuple]:
    """Pairs of positions of different groups that parity allows to be similar.

    With ``clear``, only as few pairs as connect the groups over links up to that part of
    the allowed difference: a search spreads from set to set, and each link, the closest
    to its group, brings in a new one.
    """
    words = np.array([len(one) // 8 for one in bits])
    folded = {}  # parity by its length; similar sets have equal lengths, or one twice the other's
    for length in np.unique(words):
        folded[length] = np.zeros((len(bits), length), np.uint64)
        for i in np.flatnonzero((words == length) | (words == 2 * length)):
            folded[length][i] = np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, length), 0)

    def least_apart(i: int, others: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        apart = np.abs(sizes[others] - sizes[i]) * (100 + similarity)
        near, common = apart <= allowed, np.minimum(words[others], words[i])
        for length in np.unique(common[near]):
            which = near & (common == length)
            differing = np.bitwise_count(folded[length][others[which]] ^ folded[length][i]).sum(1, dtype=np.int64)
            apart[which] = np.maximum(apart[which], differing * (100 + similarity))
        return apart

    found, left, queue = [], np.arange(len(bits)), deque()
    while len(left) or queue:
        if not queue:
            queue.extend(left[groups[left] == groups[left[0]]])
            left = left[groups[left] != groups[left[0]]]
        i = queue.popleft()
        allowed = (sizes[left] + sizes[i]) * (100 - similarity)
        apart = least_apart(i, left, allowed)
        near = np.flatnonzero(apart <= (clear or 1) * allowed)
        near = left[near[np.argsort(apart[near], kind="stable")]]
        if clear and len(near):
            new, first = np.unique(groups[near], return_index=True)
            near, reached = near[first], np.isin(groups[left], new)
            queue.extend(left[reached])
            left = left[~reached]
        found += [(i, j) for j in near]
    return found


def gathered(dealt: DataFrame, sketches: DataFrame) -> DataFrame:
    """Arrays of the sets ``dealt`` to each cell, with their sizes and parities from ``sketches``."""
    return dealt.join(sketches, "node").groupBy("place", "cell").agg(
        F.array_sort(F.collect_list(F.struct("node", "group", "n_shingles", "parity"))).alias("members")).filter(
        F.size("members") > 1)


def home_cells(met: DataFrame) -> DataFrame:
    """Each set in one cell of its home key; the key's first set is in all of these and so connects them."""
    parts = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    first = F.col("node") == F.col("least")
    return met.filter(F.col("home") | first).select(
        F.col("key").alias("place"), "node", F.col("node").alias("group"),
        F.explode(F.when(first, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))).alias("cell"))


def grouped(rows: DataFrame, groups: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``rows`` with the ``group`` of their ``node``; a node without links is its own group."""
    roots = groups.select(F.col("node").alias(node), F.col("root").alias(group))
    return rows.join(roots, node, "left").withColumn(group, F.coalesce(group, node))


def meeting_places(shared: DataFrame, folder: str) -> DataFrame:
    """Each ``node`` and ``group`` once per place where it meets other groups.

    The ``main`` group of a key is its largest.  A set outside it meets all of that group
    at one place if its keys would show it as many sets one by one, else under each key.
    ``a`` and ``b`` are the cells that the main group and the others fill.
    """
    shared, count = written(shared, folder), F.count(F.lit(1))
    nodes = shared.select("node", "group").distinct()
    sizes = nodes.groupBy(F.col("group").alias("main")).agg(count.alias("size"))
    mixed = shared.groupBy("key", "group").agg(count.alias("n")).groupBy("key").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("most")).filter("all > most.n")
    mixed = mixed.select("key", "most.n", F.col("most.group").alias("main")).join(sizes, "main")
    seen = F.sum("n").over(Window.partitionBy("main", "node"))
    others = written(shared.join(mixed, "key").filter("group <> main").select(
        "key", "main", "node", "group", (seen >= F.col("size")).alias("whole")), folder)

    whole = others.filter("whole").select("main", "node", "group").distinct()
    main = nodes.withColumn("main", F.col("group")).join(whole.select("main").distinct(), "main", "left_semi")
    # Keys are not negative, so the places of groups are.
    whole = whole.unionByName(main).withColumn("place", -1 - F.col("main"))
    single = shared.join(others.filter("not whole").select("key", "main").distinct(), "key").withColumnRenamed("key", "place")
    met = written(whole.unionByName(single.select(whole.columns)), folder)

    in_main = F.col("group") == F.col("main")
    cells = met.groupBy("place").agg(F.ceil(F.count_if(in_main) / CELL).cast("int").alias("a"),
                                     F.ceil(F.count_if(~in_main) / CELL).cast("int").alias("b"))
    return met.join(cells, "place")


def single_cells(met: DataFrame, deal: int) -> DataFrame:
    """Each set in one cell of every place, another one with each ``deal``."""
    cell = F.pmod(F.xxhash64("node", F.lit(deal)), F.ceil((F.col("a") + F.col("b")) / 2))
    return met.select("place", "node", "group", cell.alias("cell"))


def crossed_cells(met: DataFrame) -> DataFrame:
    """Cells in which all sets of different groups at a place meet, but those of its main group not each other."""
    in_main, mark = F.col("group") == F.col("main"), F.xxhash64("node")
    dealt = met.select(
        "place", "node", "group", F.when(in_main, F.pmod(mark, "a")).otherwise(F.col("a") + F.pmod(mark, "b")).alias("own"),
        F.explode(F.sequence(F.when(in_main, F.col("a")).otherwise(0), F.col("a") + F.col("b") - 1)).alias("other"))
    return dealt.select("place", "node", "group", F.struct(F.least("own", "other"), F.greatest("own", "other")).alias("cell"))


def candidate_links(found: DataFrame, similarity: int, clear: float | None) -> DataFrame:
    """Distinct pairs ``u``, ``v`` of nodes that may be similar."""

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for nodes, groups, sizes, bits in batch.itertuples(index=False, name=None):
                rows += [(nodes[i], nodes[j]) for i, j in likely_links(sizes, bits, groups, similarity, clear)]
            yield pd.DataFrame(rows, columns=["u", "v"])

    arrays = found.select("members.node", "members.group", "members.n_shingles", "members.parity")
    pairs = arrays.mapInPandas(joined, "u long, v long")
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, size: int, similarity: int, folder: str) -> DataFrame:
    """``pairs`` with whether their full sets are ``similar``."""

    @F.pandas_udf("array<long>")
    def elements(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, size).view(np.int64) for text in texts], dtype=object)

    nodes = written(pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct(), folder)
    full = sets.select("node", "text").join(nodes, "node", "left_semi").select("node", elements("text").alias("elements"))
    full = written(full, folder)
    left, right = (full.select(F.col("node").alias(name), F.col("elements").alias(f"set_{name}")) for name in "uv")
    both = F.size(F.array_intersect("set_u", "set_v"))
    union = F.size("set_u") + F.size("set_v") - both
    return pairs.join(left, "u").join(right, "v").select("u", "v", (100 * both >= similarity * union).alias("similar"))


def similar_documents(documents: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Size of every document's set and the group of documents that links connect it with.

    ``component_id`` is the smallest ``doc_id`` of the group; that document is ``kept``.
    Null texts and texts without words have an empty set and link with nothing.  Repeated
    rows fall into one group, and a group whose ids are all null has the id null.  Other
    columns play no part.
    """
    folder = f"{checkpoint_root(documents.sparkSession)}/sets-{uuid.uuid4().hex}"
    sets = written(sketched(documents, size).withColumn("node", F.monotonically_increasing_id()), folder)
    same = written(sets.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("node", "signature")).alias("s")).select(
        "digest", "first_id", "s.*"), folder)

    keys = F.pandas_udf(meeting_keys, "array<long>")("signature")
    by_key, by_members = Window.partitionBy("key"), Window.partitionBy("n", "least", "mark")
    shared = same.select("node", F.explode(keys).alias("key")).select(
        "key", "node", F.count(F.lit(1)).over(by_key).alias("n"), F.min("node").over(by_key).alias("least"),
        F.bit_xor(F.xxhash64("node")).over(by_key).alias("mark")).filter("n > 1")
    # Many keys have the same members; one of them is enough.
    once = shared.withColumn("first_key", F.min("key").over(by_members)).filter("key = first_key")
    home = F.max(F.struct("n", "key")).over(Window.partitionBy("node"))["key"]
    met = written(once.select("key", "node", "n", "least", (F.col("key") == home).alias("home")), folder)
    nodes = written(met.select("node").distinct(), folder)
    sketches = written(sets.select("node", "n_shingles", "parity").join(nodes, "node", "left_semi"), folder)

    def checked(dealt: DataFrame, clear: float | None) -> DataFrame:
        pairs = written(candidate_links(gathered(written(dealt, folder), sketches), similarity, clear), folder)
        return written(confirmed(pairs, sets, size, similarity, folder), folder)

    links = checked(home_cells(met), CLEAR).filter("similar")
    shared = met.select("key", "node")
    places = meeting_places(grouped(shared, connected(links)), folder)
    deal, outside = 0, None
    while True:
        links = links.unionByName(checked(single_cells(places, deal), 1.0).filter("similar"))
        groups = connected(links)
        places = meeting_places(grouped(shared, groups), folder)
        before, outside = outside, places.filter("b > 1 and group <> main").count()
        if not outside or before and 2 * outside > before:
            break
        deal += 1
    rest = checked(crossed_cells(places), None).filter("similar")
    if not rest.isEmpty():
        groups = connected(links.unionByName(rest))

    roots = same.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = roots.join(first, "root").select("digest", "component_id")
    empty = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    out = sets.select("doc_id", "n_shingles", "digest").join(found, "digest").select("doc_id", "n_shingles", "component_id")
    return out.unionByName(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
