"""The limit for shared lines follows the size of the source."""

from __future__ import annotations

from innsight.llm.line_rules import quality_rules


def test_limit_is_a_share_of_the_source(spark):
    def text(source, i, line):
        return f"{line}\n" + " ".join(f"{source}{i}x{k}" for k in range(30))

    rows = [(i, text("a", i, "home news contact"), "small") for i in range(20)]
    # Eight of 400 texts share a short line: more than the least number, but a small part.
    rows += [(100 + i, text("b", i, "see below" if i < 8 else f"line {i}"), None) for i in range(400)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["shared_words"] for r in found if r["doc_id"] < 100} == {3}
    assert {r["shared_words"] for r in found if r["doc_id"] >= 100} == {0}
