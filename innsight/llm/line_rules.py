"""Quality rules for documents, with lines counted across each source's documents.

A line that a good part of a source's different texts share, such as a menu or a notice,
is not part of what a document says.  Lines are normalised and hashed, the distinct
texts that hold a line are counted by source, and lines above the limit are taken
away.  A document of which too little is left is rejected, as are short and repetitive
ones.  Everything is a DataFrame expression, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import checkpoint_root

LEAST_WORDS = 20
MOST_REPEATED = 30
"""Percent of words that may stand in passages of eight words which occur more than once."""
LINE_SHARE = 5
"""Percent of a source's distinct texts that may share a line."""
LINE_DOCUMENTS = 5
"""Distinct texts that may share a line in a source of any size."""
LEAST_LEFT = 10
"""Percent of words that must be left without shared lines."""
WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"


def repeated_words(documents: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: words in windows of eight that occur again.

    Hashes of one, two, four and eight words follow from each other.  Equal windows
    meet by sorting numbers made of a hash and its position.
    """
    def doubled(column: str, step: int) -> Column:
        return F.zip_with(column, F.slice(column, step + 1, F.size(column)), lambda a, b: F.xxhash64(a, b))

    size = F.size("h")
    out = documents.withColumn("h", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    for step in (1, 2, 4):
        out = out.withColumn("h", doubled("h", step))
    out = out.withColumn("h", F.slice("h", 1, F.greatest(size - (WINDOW - 1), F.lit(0))))
    again = F.size(F.array_distinct("h")) < size
    out = out.withColumn("h", F.when(again, F.col("h")))
    out = out.withColumn("places", F.ceil(F.log2(size + 1)).cast("int"))
    out = out.withColumn("h", F.sort_array(F.expr("transform(h, (x, i) -> shiftleft(x, places) | i)")))
    same = "shiftright(k, places) = shiftright({}, places)"
    near = " or ".join(f"coalesce({same.format(f'get(h, i {d} 1)')}, false)" for d in "-+")
    out = out.withColumn("h", F.sort_array(F.expr(
        f"transform(filter(h, (k, i) -> {near}), k -> k & (shiftleft(1L, places) - 1))")))
    gaps = F.zip_with("h", F.slice("h", 2, F.size("h")), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("h", "places")


def base_rules(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of ``doc_id``, ``text_hash`` and ``text``."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select(
        "doc_id", "text_hash", F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
    )
    counted = counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    counted = repeated_words(counted.drop("lines").withColumn("n_words", F.size("words").cast("long")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def normalised(line: Column) -> Column:
    """A line as it is compared with others: small letters, single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), SPACE, " "))


def shared_lines(documents: DataFrame, most: int = LINE_DOCUMENTS) -> DataFrame:
    """Hashes of each document's lines that too many texts of its source hold, with their number of words ``n``.

    These are over ``most`` texts and over ``LINE_SHARE`` percent of the source's texts.
    """
    plain = F.transform(F.split(F.lower("text"), "\n"), lambda line: F.trim(F.regexp_replace(line, SPACE, " ")))
    lines = F.transform(F.filter(plain, lambda line: line != ""), lambda line: F.struct(
        F.xxhash64(line).alias("line"), F.regexp_count(line, F.lit(" ")).alias("spaces")))
    rows = documents.select("doc_id", "text_hash", "source", F.explode(lines).alias("l"))
    rows = rows.groupBy("doc_id", "text_hash", "source", F.col("l.line").alias("line")).agg(
        F.sum(F.col("l.spaces") + 1).alias("n")).checkpoint()
    texts = rows.select("source", "line", "text_hash").distinct().groupBy("source", "line").count()
    sizes = rows.select("source", "text_hash").distinct().groupBy(F.col("source").alias("of")).agg(
        F.count(F.lit(1)).alias("size")).filter(F.col("size") > most)
    many = texts.filter(F.col("count") > most).join(sizes, F.col("source").eqNullSafe(F.col("of")))
    shared = many.filter(100 * F.col("count") > LINE_SHARE * F.col("size")).select(
        F.col("source").alias("s"), F.col("line").alias("l"))
    return rows.join(shared, F.col("source").eqNullSafe(F.col("s")) & (F.col("line") == F.col("l")))


def shared_line_words(documents: DataFrame, most: int = LINE_DOCUMENTS) -> DataFrame:
    """``shared_words``: words of each document in lines that too many texts of its source hold."""
    return shared_lines(documents, most).groupBy("doc_id", "text_hash").agg(F.sum("n").alias("shared_words"))


def without_shared_lines(documents: DataFrame, most: int = LINE_DOCUMENTS) -> DataFrame:
    """``documents`` with each ``text`` freed of the lines that too many texts of its source hold.

    Other lines, blank ones included, stay as they are, and so do all other columns, null
    texts and repeated rows.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "source", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    found = shared_lines(rows.drop("row"), most).groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("t")).agg(
        F.collect_set("line").alias("shared"))
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), "left")
    own = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("shared", F.xxhash64(normalised(line))))
    cleaned = F.when(F.col("shared").isNull(), F.col("row.text")).otherwise(F.array_join(own, "\n"))
    return rows.select(F.col("row").withField("text", cleaned).alias("row")).select("row.*")


def quality_rules(documents: DataFrame, most: int = LINE_DOCUMENTS) -> DataFrame:
    """Counts, ``base_failed`` and the verdict ``kept`` for every document.

    A null text has no words and fails.  Documents without a source count as one source.
    Equal texts count once for a line, so copies of a document don't reject each other.
    Repeated rows give repeated results; other columns of ``documents`` play no part.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", "source", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    shared = shared_line_words(documents, most).withColumnsRenamed({"doc_id": "d", "text_hash": "t"})
    ruled = base_rules(documents).join(
        shared, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), "left")
    shared_words = F.least(F.coalesce("shared_words", F.lit(0)), F.col("n_words"))
    left = F.col("n_words") - F.col("shared_words")
    enough = (left >= LEAST_WORDS) & (100 * left >= LEAST_LEFT * F.col("n_words"))
    return ruled.withColumn("shared_words", shared_words).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "shared_words",
        "base_failed", (~F.col("base_failed") & enough).alias("kept"))
