"""Source divergence against a plain statement of its arithmetic, on rows made up for the test."""

from __future__ import annotations

import collections
import random
import re

import pyarrow as pa
import pytest

from innsight.llm import source_divergence as divergence


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        documents.update((lang or "", w) for w in set(words))
    out = set()

    def shares(count, kept):
        total = sum(count[w] for w in kept)
        return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

    for lang in {key[0] for key in counts}:
        kept = [w for (of, w), n in documents.items() if of == lang and n >= least]
        own = {source: shares(count, kept) for (of, source), count in counts.items() if of == lang}
        usual = shares(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()), kept)
        for source, p in own.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept), name.encode()) for name, q in own.items()
                     if name != source]
            terms = [(-((p[w] - usual[w]) ** 2 // (p[w] + usual[w])), w.encode()) for w in kept
                     if counts[lang, source][w] and p[w] > usual[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_arithmetic(spark, monkeypatch, small):
    if small:  # many transducers, blocks and sets of sources, and counts passed on early
        for name, value in {"STRETCH": 3, "BLOCK": 4, "SOURCES": 2, "HELD": 20}.items():
            monkeypatch.setattr(divergence, name, value)
    rng = random.Random(3)
    words = ["Alpha", "beta", "béta", "gam ma", "x1y", "日本", "omega's", "ALPHA", "be", "bet", "ß"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice("abcdé") * 2)
            for _ in range(90)]
    rows += [(None, "en", None), ("", "fr", "only"), ("rare words here", "en", "aa"), ("long " * 5000, "en", "aa")] + rows[:5]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, value int, item string")
    found = divergence.source_divergence(documents, 6, 4).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows, 6, 4)
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def test_transducer_is_minimal_and_gives_places():
    terms = sorted(a + b for a in (b"st", b"sl", b"x") for b in (b"op", b"ops", b"ay", b"ays", b"\xc3\xa9"))
    automaton = divergence.Transducer(terms)
    assert [automaton.place(t) for t in terms] == list(range(len(terms)))
    assert all(automaton.place(t) is None for t in (b"", b"s", b"sto", b"stopss", b"zop"))
    # The states after: nothing, s, any of the beginnings, then a, o or the first byte of é, then ay or op, and the end.
    assert len(automaton.steps) == 8


def test_terms_are_counted_once_a_source(monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 1)
    batch = pa.RecordBatch.from_pydict({
        "lang": ["en"] * 6, "source": ["a", "b"] * 3, "text": ["Tea tea", "tea", "tea cup", "cup", "", "cup"]})
    found = [tuple(row.values()) for part in divergence.source_terms([batch]) for row in part.to_pylist()]
    assert sorted(found) == [("en", "a", b"cup", 1, 1), ("en", "a", b"tea", 3, 2), ("en", "b", b"cup", 2, 2), ("en", "b", b"tea", 1, 1)]
