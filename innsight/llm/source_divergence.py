"""How far each source's choice of words departs from its language and from other sources.

The vocabulary of a language is every term in enough of its documents.  Sorted terms are
built into minimal acyclic transducers: automata in which terms share beginnings and
endings, and whose steps add up to the term's place in sorted order.  The terms of every
source then run through these transducers, and the places stand for the terms from there
on, ties included.

A transducer holds a bounded stretch of the vocabulary.  Texts are read once: workers count
the terms of their texts, and the documents that have them, by source, so that a frequent
term travels once a worker and source and runs through a transducer once a source.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import checkpoint_root

MIN_DOCUMENTS = 10
TOP_TERMS = 10
STRETCH = 16_384
"""Terms in one transducer."""
DEALT = 16
"""Tasks among which the words of one transducer are dealt."""
BLOCK = 4096
"""Terms, and ``SOURCES`` sources, that are compared at once."""
SOURCES = 64
HELD = 500_000
"""Counts that a worker gathers before it passes them on."""

LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
"""For each byte its lower-case letter, or a space if it belongs to no term."""


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, where only A-Z are lower-cased and all characters beyond ASCII are letters."""
    return text.encode("utf-8").translate(LETTERS).split()


class Transducer:
    """Minimal acyclic automaton of sorted, distinct terms that gives each its place among them."""

    def __init__(self, terms: Iterable[bytes]):
        self.steps: list[dict[int, tuple[int, int]]] = []
        self.ends: list[bool] = []
        sizes: list[int] = []
        known: dict[tuple, int] = {}
        path = [(0, [False], [])]  # the open states along the last term: byte, whether a term ends, arcs

        def close(depth: int) -> int:
            state = -1
            while len(path) > depth:
                byte, (ends,), arcs = path.pop()
                state = known.setdefault((ends, *arcs), len(sizes))
                if state == len(sizes):
                    steps, before = {}, int(ends)
                    for arc, target in arcs:
                        steps[arc] = target, before
                        before += sizes[target]
                    self.steps.append(steps)
                    self.ends.append(ends)
                    sizes.append(before)
                if path:
                    path[-1][2].append((byte, state))
            return state

        last = b""
        for term in terms:
            common = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(common + 1)
            path.extend((byte, [False], []) for byte in term[common:])
            path[-1][1][0] = True
            last = term
        self.root = close(0)
        self.size = sizes[self.root]

    def place(self, term: bytes) -> int | None:
        """Number of terms before ``term``; null if it isn't one of them."""
        state, before = self.root, 0
        for byte in term:
            step = self.steps[state].get(byte)
            if step is None:
                return None
            state = step[0]
            before += step[1]
        return before if self.ends[state] else None


def source_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in a source of a language, and in how many documents; in parts, so that few are held."""
    found, held = defaultdict(list), 0

    def gathered() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({name: pa.concat_arrays(parts) for name, parts in found.items()})

    for batch in batches:
        for (lang, source), texts in batch.to_pandas().groupby(["lang", "source"], sort=False)["text"]:
            terms = [terms_of(text) for text in texts]
            coded = pa.array(chain.from_iterable(terms), pa.binary()).dictionary_encode()
            codes, size = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
            text_of = np.repeat(np.arange(len(terms)), [len(one) for one in terms])
            pairs = np.sort(codes * len(terms) + text_of)
            distinct = pairs[np.diff(pairs, prepend=-1) > 0] // len(terms)
            for name, values in {"lang": pa.repeat(lang, size), "source": pa.repeat(source, size), "term": coded.dictionary,
                                 "n": pa.array(np.bincount(codes, minlength=size)),
                                 "documents": pa.array(np.bincount(distinct, minlength=size))}.items():
                found[name].append(values)
            held += size
            if held > HELD:
                yield gathered()
                found.clear()
                held = 0
    if found:
        yield gathered()


def build_transducers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per stretch of sorted terms: its language, first term, size and transducer."""
    lang, terms = None, []

    def built() -> pd.DataFrame:
        one = Transducer(terms)
        return pd.DataFrame({"lang": [lang], "first": [terms[0]], "size": [one.size], "transducer": [pickle.dumps(vars(one))]})

    for batch in batches:
        for now, term in zip(batch["lang"], batch["term"]):
            if terms and (now != lang or len(terms) == STRETCH):
                yield built()
                terms = []
            lang = now
            terms.append(bytes(term))
    if terms:
        yield built()


def placed_terms(counts: DataFrame, transducers: DataFrame) -> DataFrame:
    """``counts`` of kept terms by ``lang`` and ``source``, with the ``place`` of each ``term``.

    The driver sees the first term of each transducer, not the vocabulary.
    """
    stretches = sorted((r["lang"], bytes(r["first"]), r["size"])
                       for r in transducers.select("lang", "first", "size").collect())
    firsts, starts, numbers = defaultdict(list), [], defaultdict(list)
    for number, (lang, first, size) in enumerate(stretches):
        starts.append(starts[-1] + stretches[number - 1][2] if firsts[lang] else 0)
        firsts[lang].append(first)
        numbers[lang].append(number)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [bisect_right(firsts.get(lang, ()), term) for lang, term in zip(batch["lang"], batch["term"])]
            batch.insert(0, "stretch", [numbers[lang][at - 1] if at else -1 for lang, at in zip(batch["lang"], places)])
            yield batch[batch["stretch"] >= 0]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = Transducer(())
        for batch in batches:
            rows = []
            for stretch, lang, source, term, n, transducer in batch.itertuples(index=False, name=None):
                if transducer is not None:  # sorts before the words of its stretch
                    vars(current).update(pickle.loads(transducer))
                    continue
                place = current.place(term)
                if place is not None:
                    rows.append((lang, source, starts[stretch] + place, term, n))
            yield pd.DataFrame(rows, columns=["lang", "source", "place", "term", "n"])

    at = {(lang, first): number for number, (lang, first, _) in enumerate(stretches)}

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["stretch"] = [at[lang, bytes(first)] for lang, first in zip(batch["lang"], batch["first"])]
            yield batch[["stretch", "lang", "transducer"]]

    words = counts.select("lang", "source", "term", "n").mapInPandas(dealt, "stretch int, lang string, source string, term binary, n long")
    words = words.withColumn("part", F.pmod(F.xxhash64("source", "term"), F.lit(DEALT)).cast("int"))
    automata = transducers.mapInPandas(numbered, "stretch int, lang string, transducer binary").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    automata = automata.withColumn("n", F.lit(0).cast("long"))
    both = words.unionByName(automata, allowMissingColumns=True).repartition("stretch", "part").sortWithinPartitions(
        "stretch", "part", F.asc_nulls_first("term"))
    return both.select("stretch", "lang", "source", "term", "n", "transducer").mapInPandas(
        placed, "lang string, source string, place long, term binary, n long")


def share(n: Column, total: Column, size: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in thousand-millionths."""
    part = F.lit(10**9).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, (total + 2 * size).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compared_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence ``value`` of each two sources ``a`` < ``b`` of a language over its whole vocabulary.

    ``groups`` has each source's ``base``, the share of terms that it lacks.  Sources meet
    for ``BLOCK`` terms and two sets of about ``SOURCES`` sources at a time.
    """
    per_lang = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCES).cast("int").alias("sets"))
    dealt = groups.join(per_lang, "lang").withColumn("own", F.pmod(F.xxhash64("source"), F.col("sets")).cast("int"))
    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("size") / BLOCK) - 1, F.lit(0).cast("long")))
    cells = dealt.withColumn("block", F.explode(blocks)).join(
        shares.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("lang", "source", "block").agg(
            F.collect_list(F.struct((F.col("place") % BLOCK).alias("at"), "p")).alias("found")),
        ["lang", "source", "block"], "left")
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sets") - 1))).withColumn(
        "low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compared(cell: pd.DataFrame) -> pd.DataFrame:
        width = int(min(BLOCK, max(cell["size"].iloc[0] - cell["block"].iloc[0] * BLOCK, 0)))
        p = np.repeat(cell["base"].to_numpy(np.int64)[:, None], width, 1)
        for row, at, shares_there in zip(p, cell["at"], cell["p"]):
            if at is not None:
                row[at] = shares_there
        names, own = cell["source"].to_numpy(), cell["own"].to_numpy()
        left, right = own == cell["low"].iloc[0], np.flatnonzero(own == cell["high"].iloc[0])
        rows = []
        for i in np.flatnonzero(left):
            others = right[names[right] > names[i]] if cell["low"].iloc[0] == cell["high"].iloc[0] else right
            gap = p[others] - p[i]
            values = (gap * gap // np.maximum(p[others] + p[i], 1)).sum(1)
            rows += [(names[i], names[j], int(v)) for j, v in zip(others, values)]
        found = pd.DataFrame(rows, columns=["a", "b", "value"])
        found.insert(0, "lang", cell["lang"].iloc[0])
        return found

    parts = cells.select("lang", "block", "low", "high", "own", "source", "size", "base",
                         "found.at", "found.p").groupBy(
        "lang", "block", "low", "high").applyInPandas(compared, "lang string, a string, b string, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def ranked(rows: DataFrame, part: str, *ties: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), *ties)
    return rows.select("*", F.lit(part).alias("part"), F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """For each source and language, its distance from the other sources and the terms it overuses most.

    Part ``pair`` ranks the language's other sources by the divergence of their term
    shares.  Part ``term`` ranks up to ``top`` terms that the source uses more than its
    language does.  A term counts if at least ``least`` documents of the language have
    it.  Null text, language or source count as empty; repeated rows count each time;
    other columns play no part.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = rows.mapInArrow(source_terms, "lang string, source string, term binary, n long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).checkpoint()
    kept = found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(
        F.col("documents") >= least).select("lang", "term")
    ordered = kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    transducers = ordered.mapInPandas(
        build_transducers, "lang string, first binary, size long, transducer binary").checkpoint()
    counts = placed_terms(found, transducers).checkpoint()

    sizes = transducers.groupBy("lang").agg(F.sum("size").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        sizes, "lang", "left").fillna(0, ["total", "size"])
    groups = groups.withColumn("base", F.when(F.col("size") > 0, share(zero, F.col("total"), F.col("size"))).otherwise(zero))
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "place", "term", share(F.col("n"), F.col("total"), F.col("size")).alias("p"))
    pairs = compared_sources(shares, groups.select("lang", "source", "size", "base"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = ranked(pairs.select("lang", both.alias("e"), "value").select("lang", "e.*", "value"), "pair", "item")

    whole = counts.groupBy("lang", "place").agg(F.sum("n").alias("n"))
    lang_totals = totals.groupBy("lang").agg(F.sum("total").alias("total")).join(sizes, "lang")
    usual = whole.join(lang_totals, "lang").select(
        "lang", "place", share(F.col("n"), F.col("total"), F.col("size")).alias("q"))
    more = shares.join(usual, ["lang", "place"]).filter("p > q").select(
        "lang", "source", "place", F.col("term").cast("string").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    terms = ranked(more, "term", "place").filter(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(*columns).unionByName(terms.select(*columns))
