"""Boosted trees learn a planted rule, and their SQL gives the same scores."""

from __future__ import annotations

import numpy as np

from innsight.llm.private_data import boosted_trees


def test_trees_learn_and_become_sql(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 10, (300, 4)).astype(float)
    label = ((x[:, 1] > 4) & (x[:, 3] < 7)).astype(float)
    taught = np.where(np.arange(300) < 200, 3, 0)
    sql, scores = boosted_trees(x, label, taught)
    assert ((scores > 0.5) == label)[200:].mean() > 0.97
    rows = spark.createDataFrame([(i, (row.tolist(),)) for i, row in enumerate(x)], "i int, c struct<features: array<double>>")
    found = {r["i"]: r["score"] for r in rows.selectExpr("i", f"{sql} as score").collect()}
    assert all(abs(found[i] - score) < 1e-4 for i, score in enumerate(scores))
