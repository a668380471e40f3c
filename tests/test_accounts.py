"""Account identities against a comparison of all spellings."""

from __future__ import annotations

import random

from innsight.operators.accounts import account_identities, account_key


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(counts: dict[str, int]) -> dict[str, str]:
    keys: dict[str, list[str]] = {}
    for account in counts:
        keys.setdefault(account_key(account), []).append(account)
    n = {key: sum(counts[a] for a in accounts) for key, accounts in keys.items()}
    digits = {key: [c for c in key if c.isdecimal()] for key in keys}

    def end(key: str) -> str:
        others = [o for o in keys if len(key) >= 10 and len(o) >= 10 and n[o] >= 20 * n[key] and digits[o] == digits[key]
                  and one_edit(key, o)]
        return end(min(others, key=lambda o: (-n[o], o))) if others else key

    return {a: min(keys[end(key)], key=lambda b: (-counts[b], b)) if key else a
            for key, accounts in keys.items() for a in accounts}


def test_identities_equal_comparison_of_all_spellings(spark):
    # Made-up channels; the last of each line are rare misspellings.
    counts = {
        "Sunrise Travel": 900, "SUNRISE-travel": 40, "Sunrise Travle": 3, "Sunris Travel": 20, "Sunriss Travel": 1, "Sunri Travel": 1,
        "익스피디아 E.C": 300, "익스피디아 H.C": 280, "익스피디야 E.C": 2, "아고다": 500, "아고디": 1,
        "Agency 2024 North": 100, "Agency 2025 North": 1, "Agency 2024 Nort": 1, "--": 5, "++": 7, "": 2, "Ａｇｅｎｃｙ 2024 North": 4,
    }
    rng = random.Random(3)
    for base, n in (("abcdefghijkl", 4000), ("abcdefghijkm", 150), ("abcdefghijk", 7)):
        counts[base] = n
        for _ in range(12):
            i = rng.randrange(len(base))
            counts[base[:i] + rng.choice(["", "x", "yz"]) + base[i + 1:]] = rng.choice([1, 2, 7])
    rows = [(a,) for a, n in counts.items() for _ in range(n)] + [(None,)] * 3
    found = account_identities(spark.createDataFrame(rows, "account string")).collect()
    assert len(found) == len(counts) and {r["account"]: r["bookings"] for r in found} == counts
    assert {r["account"]: r["identity"] for r in found} == plain(counts)
    named = plain(counts)
    assert named["Sunriss Travel"] == "Sunrise Travel" and named["익스피디아 H.C"] == "익스피디아 H.C"
