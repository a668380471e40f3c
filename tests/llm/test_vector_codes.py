"""Vector codes against a search of all entries in plain integers, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from innsight.llm.vector_codes import nearest_entries, vector_codes, with_label_error

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    width = len(rows[0][1]) // parts
    whole = {i: [[math.floor(1024 * x) for x in v[p * width: (p + 1) * width]] for p in range(parts)] for i, v, _ in rows}
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for vector in whole.values():
                own[nearest(vector[p], book)[1]].append(vector[p])
            books[p] = [[sum(c) // len(found) for c in zip(*found)] if found else entry for entry, found in zip(book, own)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in whole.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for i, c in codes.items()}, hashlib.sha256(
        text.encode()).hexdigest()


@pytest.mark.parametrize("scale", [1.0, 1e12])
def test_codes_equal_plain_search(spark, scale):
    rng = random.Random(5)
    rows = [(i, [float(np.float32(rng.gauss(0, scale))) for _ in range(8)], rng.choice([0, 1, None])) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(20)]  # copies, so that entries tie
    odd = [(900, None, 1), (901, [None] + [0.5] * 7, 1), (902, [float("nan")] * 8, 0), (903, [float("-inf")] * 8, None)]
    short = [(904, [0.5] * 5, 7), (905, [], None)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + short], SCHEMA).repartition(3)
    expected, digest = plain(rows, 4, 40, 2)
    found = {r["vec_id"]: r for r in with_label_error(vector_codes(frame, entries=40, rounds=2)).collect()}
    assert set(found) == {*expected, 904, 905} and found[904]["code"] is None and found[905]["error"] is None
    errors = {label: sum(expected[i][1] for i, _, other in rows if other == label) for label in (0, 1, None)}
    for i, _, label in rows:
        r = found[i]
        assert (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) == (*expected[i], errors[label], digest)


def test_tables_without_vectors(spark):
    for rows in ([], [(1, None, 1, "x", 1)]):
        assert with_label_error(vector_codes(spark.createDataFrame(rows, SCHEMA))).count() == 0


def test_equal_distances_take_the_lowest_entry():
    entries = np.array([[4, 0], [0, 4], [0, 0], [4, 0]])
    found, distance = nearest_entries(np.array([[2, 2], [4, 1], [0, 0]]), entries)
    assert found.tolist() == [0, 0, 2] and distance.tolist() == [8, 1, 0]
