"""Groups of similar documents against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from innsight.llm import similar_sets


def pairs_of(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def made_up_texts() -> list[str | None]:
    """Families of texts in which each is a small change of an earlier one, and odd texts."""
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \t", "one", "ONE ", "two", "one two", "a b " * 9000, "a b " * 8000]
    for family in range(6):
        members = [[f"w{rng.randint(0, 400)}" for _ in range(rng.choice([8, 60, 200]))]]
        for _ in range(25):
            text = list(rng.choice(members))
            for _ in range(max(1, len(text) // 25)):
                text[rng.randrange(len(text))] = f"n{rng.randint(0, 10**6)}"
            members.append(text)
        texts += [" ".join(m) for m in members]
    return texts + texts[-5:]


@pytest.mark.parametrize("cell, clear", [(1024, 0.9), (4, 0.9), (16, 3.0)])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, cell, clear):
    # Small cells part the members of a key; links that are too readily taken for clear must be put right.
    monkeypatch.setattr(similar_sets, "CELL", cell)
    monkeypatch.setattr(similar_sets, "CLEAR", clear)
    texts = made_up_texts()
    sets = [pairs_of(t) for t in texts]
    root = list(range(len(texts)))
    for _ in range(8):
        for i, a in enumerate(sets):
            for j in range(i):
                if root[i] != root[j] and a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                      "doc_id long, text string, node string, n_shingles int")
    found = {r["doc_id"]: r for r in similar_sets.similar_documents(documents).collect()}
    assert len(found) == len(texts)
    for i, elements in enumerate(sets):
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (len(elements), root[i], root[i] == i)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "d e"), (2, None)]
    found = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r["doc_id"], r["component_id"], r["kept"]) for r in found))) == [
        "(1, 1, True)", "(1, 1, True)", "(2, 2, True)", "(None, 1, False)", "(None, None, True)"]
    assert similar_sets.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_to_confirm_do_not_multiply_in_a_large_group(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(300):  # made-up copies of one text, each with words of its own
        changed = set(rng.sample(range(200), 4))
        texts.append((i, " ".join(f"n{i}x{k}" if k in changed else word for k, word in enumerate(words))))
    tried, confirmed = [], similar_sets.confirmed
    monkeypatch.setattr(similar_sets, "confirmed", lambda pairs, *rest: tried.append(pairs.count()) or confirmed(pairs, *rest))
    found = similar_sets.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(tried) <= 2 * len(texts)


def test_sets_of_a_large_group_are_dealt_to_few_cells(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "CELL", 8)
    dealt, candidate_links = [], similar_sets.candidate_links

    def counted(found, *rest):
        dealt.append(sum(len(r["members"]) for r in found.select("members.node").toDF("members").collect()))
        return candidate_links(found, *rest)

    monkeypatch.setattr(similar_sets, "candidate_links", counted)
    rng = random.Random(4)
    texts = []
    for i in range(400):  # made-up copies of one text, the most changed of which are similar to few others
        changed = set(rng.sample(range(200), rng.choice([3, 4, 5, 6, 7])))
        texts.append((i, " ".join(f"n{i}x{k}" if k in changed else f"w{k}" for k in range(200))))
    found = similar_sets.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(dealt) <= 10 * len(texts)
