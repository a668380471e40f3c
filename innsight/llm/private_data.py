"""Personal data in texts: strict rules, and boosted trees for what they miss.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Loose patterns propose further spans, which may overlap: anything like a number, an
address or a credential.  Some of these show by themselves that they are private, such as
a number after the word "phone".  Gradient-boosted trees learn from them, over all
documents, to judge the others by their format and the words before them.  Half of the
proposals set, for each kind, the lowest score at which enough of the selected spans are right.

The trees become one SQL expression, so all texts are read and judged inside the JVM.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 0.9
LEAST_SCORE = 0.5
"""Score below which no span is selected, however many of its kind are private."""
USUAL_SCORE = 0.8
"""Score that selects spans of a kind for which no score proves precise enough."""
TREES, DEPTH, STEP = 8, 3, 0.8
MOST = 64
"""Value at which features end."""
SPAN = "array<struct<kind: string, start: int, end: int>>"

#: Patterns of the strict rules.  Each starts only where a run of its characters starts,
#: or where the last match ended, so that long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[ -]?[0-9]){13})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Text without which a strict pattern can't match.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Generous patterns that propose spans.
LOOSE = {
    "address": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}\s?(?:@|[(\[]at[)\]])\s?[a-z0-9-]{1,64}(?:(?:\.|\s\.\s|\s?[(\[]dot[)\]]\s?)[a-z0-9-]{1,64}){1,8}",
    "number": r"(?<![0-9])[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){6,30}(?![0-9])",
    "secret": r"(?i)\b(?:password|passwd|pwd|token|secret|api_?key)\b\s?[=:]\s?[\x22']?[^\s\x22']{6,}+",
}

WHAT_PROPOSES = {"address": "@|(?i)[(\\[]at[)\\]]", "number": "[0-9]", "secret": "[=:]"}
KINDS = [*STRICT, *LOOSE]

#: What shows by itself that a proposal ``c`` is private: a domain's ending, a credential that is no
#: plain word, or a number named as personal, written like one, or with a card's check digit.
EVIDENCE = {
    "address": "rlike(c.match, '[A-Za-z]{2,}$')",
    "secret": "rlike(c.match, '[0-9@]')",
    "number": r"""(rlike(c.before, r'(?i)\b(?:(?:tele)?phone|tel|mobile|cell|fax|call|whatsapp|passport|ssn|social security|id)(?:\s(?:no|number|me|us|at|on|is))*[\s.:#=]*$')
        or rlike(c.match, r'^(?:(?:1[ .-])?(?:[(][0-9]{3}[)] ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$')
        or (rlike(c.match, r'^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3})$') and not rlike(c.before, '[A-Za-z0-9_]$')
            and luhn_check(regexp_replace(c.match, '[^0-9]', ''))))""",
}
PRIVATE = f"case c.kind {' '.join(f'when {kind!r} then {sql}' for kind, sql in EVIDENCE.items())} else false end"

#: What the trees look at: numbers about the proposed span ``c.match`` and the text before it.
FEATURES = {
    "size": "length(c.match)",
    "digits": "length(regexp_replace(c.match, '[^0-9]', ''))",
    "letters": "length(regexp_replace(c.match, '[^A-Za-z]', ''))",
    "groups": "size(split(c.match, '[^A-Za-z0-9]+'))",
    "dots": "length(c.match) - length(replace(c.match, '.', ''))",
    "dashes": "length(c.match) - length(replace(c.match, '-', ''))",
    "plus": "cast(startswith(c.match, '+') as int)",
    "at": "cast(contains(c.match, '@') as int)",
    "assigned": "cast(rlike(c.match, '[=:]') as int)",
    "contact": "cast(rlike(lower(c.before), 'mail|phone|tel|call|fax|contact|card|user|login') as int)",
    "joined": "cast(rlike(c.before, '[A-Za-z0-9_/]$') as int)",
}
FEATURE_ARRAY = f"array({', '.join(f'cast(least({sql}, {MOST}) as double)' for sql in FEATURES.values())})"


def matches(text: Column, pattern: str, possible: Column) -> Column:
    """Match, start and end (in code points) of each match, with the text before it.

    The pieces between matches give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.right(gap, F.lit(24)).alias("before"), match.alias("match")))
    empty = F.array().cast("array<struct<match: string, before: string, start: int, end: int>>")

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        one = F.struct(pair["match"].alias("match"), pair["before"].alias("before"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["all"], F.array(one)).alias("all"))

    placed = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), empty.alias("all")), place, lambda done: done["all"])
    return F.when(possible & text.rlike(pattern), placed).otherwise(empty)


def valid(kind: str, match: Column) -> Column:
    """Whether a strict match passes the check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def spans_of(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def strict_spans(text: Column) -> Column:
    """Spans of all strict rules, by kind and place."""
    parts = []
    for kind, pattern in STRICT.items():
        found = matches(text, pattern, F.contains(text, F.lit(NEEDED[kind])))
        parts.append(spans_of(kind, F.filter(found, lambda m: valid(kind, m["match"]))))
    return F.concat(*parts)


def proposals(text: Column, rest: Column) -> Column:
    """Spans that may be private, with their text and what stands before.

    Credentials are sought in the whole ``text``, for their value can hold an address or a
    card number; all else in the ``rest`` that strict spans leave.
    """
    parts = []
    for kind, pattern in LOOSE.items():
        where = text if kind == "secret" else rest
        found = matches(where, pattern, where.rlike(WHAT_PROPOSES[kind]))
        parts.append(F.transform(found, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["match"].alias("match"), m["before"].alias("before"),
            m["start"].alias("start"), m["end"].alias("end"))))
    return F.concat(*parts)


def with_proposals(documents: DataFrame) -> DataFrame:
    """``documents`` with ``strict`` spans and what else is ``proposed``."""
    text = F.coalesce("text", F.lit(""))
    # Bars keep all places, and no pattern reaches across them.
    bars = replaced(text, "strict", lambda s: F.repeat(F.lit("|"), s["end"] - s["start"]))
    out = documents.withColumn("strict", strict_spans(text)).withColumn("rest", bars)
    return out.withColumn("proposed", proposals(text, F.col("rest"))).drop("rest")


def fit_tree(x: np.ndarray, gap: np.ndarray, bend: np.ndarray, depth: int) -> tuple[str, np.ndarray]:
    """A regression tree as SQL on the ``features`` of a span ``c``, and its value for each row of ``x``.

    ``gap`` is how far each row's label lies from its score so far, ``bend`` how much the
    score answers to a step; both are weighted by the row's count.
    """
    total, weight = gap.sum(), bend.sum()
    best = total**2 / (weight + 1) + 1e-9, None, None
    for feature in range(x.shape[1] if depth else 0):
        order = np.argsort(x[:, feature], kind="stable")
        values, left, below = x[order, feature], np.cumsum(gap[order]), np.cumsum(bend[order])
        ends = np.flatnonzero(values[1:] > values[:-1])
        gains = left[ends] ** 2 / (below[ends] + 1) + (total - left[ends]) ** 2 / (weight - below[ends] + 1)
        if len(ends) and gains.max() > best[0]:
            at = ends[gains.argmax()]
            best = gains.max(), feature, (values[at] + values[at + 1]) / 2
    _, feature, limit = best
    if feature is None:
        value = STEP * total / (weight + 1)
        return f"{value:.6f}D", np.full(len(x), value)
    low, out = x[:, feature] <= limit, np.empty(len(x))
    (yes, out[low]), (no, out[~low]) = (fit_tree(x[rows], gap[rows], bend[rows], depth - 1) for rows in (low, ~low))
    return f"if(c.features[{feature}] <= {limit}D, {yes}, {no})", out


def boosted_trees(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[str, np.ndarray]:
    """Probability that a span is private: as SQL, and for each row of ``x``; rows with ``n`` of 0 teach nothing."""
    trees, score = [], np.zeros(len(x))
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        tree, values = fit_tree(x, n * (label - chance), n * chance * (1 - chance), DEPTH)
        trees.append(tree)
        score += values
    return f"1 / (1 + exp(-({' + '.join(trees)})))", 1 / (1 + np.exp(-score))


def learn_rule(documents: DataFrame) -> str:
    """SQL condition that selects judged spans ``c``: those with evidence, and those that the trees find alike.

    Proposals of all documents are counted by what the trees look at, and the trees are
    fitted to these counts.  Features end at ``MOST``, so the counts stay few however many
    documents there are, and no text is gathered.
    """
    seen = with_proposals(documents.select("text")).select(F.explode("proposed").alias("c"))
    half = F.pmod(F.xxhash64("c.match", "c.before"), F.lit(2)).alias("half")
    counts = seen.select("c.kind", half, F.expr(PRIVATE).cast("double").alias("label"), F.expr(FEATURE_ARRAY).alias("features"))
    rows = sorted(tuple(r) for r in counts.groupBy("kind", "half", "label", "features").agg(F.count(F.lit(1)).alias("n")).collect())
    if len({label for _, half, label, _, _ in rows if half == 0}) < 2:
        return "c.evident"
    kinds, halves, labels, features, n = map(np.array, zip(*rows))
    score_sql, scores = boosted_trees(features, labels, n * (halves == 0.0))
    totals: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(2))
    for i in np.flatnonzero(halves == 1):
        totals[round(float(scores[i]), 3), str(kinds[i])] += labels[i] * n[i], n[i]
    limits = score_limits([(kind, score, *sums) for (score, kind), sums in sorted(totals.items(), reverse=True)])
    chosen = " ".join(f"when '{kind}' then {limit - 0.0005}D" for kind, limit in limits.items())
    return f"(c.evident or {score_sql} >= case c.kind {chosen} end)"


def score_limits(steps: list[tuple[str, float, float, float]]) -> dict[str, float]:
    """For each kind, the lowest score from which on enough of the spans are private.

    ``steps`` has kind, score, private spans and all spans, from the highest score down.
    """
    limits = dict.fromkeys(LOOSE, USUAL_SCORE)
    totals = dict.fromkeys(LOOSE, (0.0, 0.0))
    for kind, score, right, n in steps:
        totals[kind] = right, n = totals[kind][0] + right, totals[kind][1] + n
        if right >= PRECISION * n:
            limits[kind] = max(score, LEAST_SCORE)
    return limits


def with_private_spans(documents: DataFrame, rule: str | None) -> DataFrame:
    """``documents`` with ``strict`` and ``spans``: the strict rules' spans, and these with those selected by ``rule``."""
    if rule is None:
        strict = strict_spans(F.coalesce("text", F.lit("")))
        return documents.withColumn("strict", strict).withColumn("spans", F.col("strict"))
    # Features are computed once, so that the trees stay short expressions.
    judged = f"transform(proposed, c -> struct(c.kind, c.start, c.end, {PRIVATE} as evident, {FEATURE_ARRAY} as features))"
    more = F.expr(f"transform(filter({judged}, c -> {rule}), c -> struct(c.kind as kind, c.start as start, c.end as end))")
    return with_proposals(documents).withColumn("spans", F.concat("strict", more)).drop("proposed")


def replaced(text: Column, spans: str, by: Callable[[Column], Column]) -> Column:
    """``text`` with ``by(span)`` in place of every span; overlapping spans become one."""
    merged = F.expr(f"""aggregate(array_sort({spans}, (a, b) -> a.start - b.start), cast(array() as {SPAN}), (done, s) ->
        if(size(done) > 0 and s.start < element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).kind as kind,
                  element_at(done, -1).start as start, greatest(element_at(done, -1).end, s.end) as end))),
           concat(done, array(s))))""")
    last = F.lit(2**31 - 1)
    ends = F.concat(F.array(F.lit(0)), F.transform(merged, lambda s: s["end"]))
    nexts = F.concat(merged, F.array(F.struct(F.lit("").alias("kind"), last.alias("start"), last.alias("end"))))
    pieces = F.zip_with(ends, nexts, lambda end, s: F.concat(
        F.substring(text, end + 1, s["start"] - end), F.when(s["kind"] == "", "").otherwise(by(s))))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(pieces, ""))


def redacted(text: Column, spans: str) -> Column:
    """``text`` with every span replaced by its kind in brackets."""
    return replaced(text, spans, lambda s: F.concat(F.lit("["), s["kind"], F.lit("]")))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data in every whole text; null counts as empty.

    Repeated rows give repeated results; other columns of ``documents`` play no part.
    """
    documents = documents.select("doc_id", "text")
    found = with_private_spans(documents, learn_rule(documents))
    counts = [F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in STRICT]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
