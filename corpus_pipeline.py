"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, and its result is written to the shared
checkpoint folder, so a failure costs one stage.  All stages but the last return the
columns of ``documents``.

Rows that repeat a ``doc_id`` stay or go together; documents without an id are never
dropped as copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.exact_duplicates import exact_duplicates
from innsight.llm.languages import UNKNOWN, held_out, language_of, learn_languages
from innsight.llm.near_duplicates import near_duplicate_groups
from innsight.llm.private_data import learn_rule, redacted, with_private_spans
from innsight.llm.sequence_packing import pack_documents
from innsight.session import checkpoint_root
from innsight.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in the language of the others where it is missing.

    If no document has a language to learn from, only those without any letter go.
    """
    model = learn_languages(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct("*").alias("row"), language_of(model, docs["text"]).alias("found"))
    judged = judged.filter(F.col("found.lang_pred") != UNKNOWN)
    filled = F.col("row").withField("lang", F.coalesce("row.lang", "found.lang_pred"))
    return judged.select(filled.alias("row")).select("row.*")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, exact_duplicates(docs).filter("not kept"))


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without(docs, near_duplicate_groups(docs).filter("doc_id <> component_id"))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    rows = docs.select("text", F.col("doc_id"), F.struct("*").alias("row"))
    found = with_private_spans(rows, learn_rule(docs)).select("row", redacted(F.col("text"), "spans").alias("clean"))
    row = F.col("row").withField("text", F.col("clean")).withField("n_chars", F.length("clean").cast("long"))
    return found.select(row.alias("row")).select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("languages", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("private data", without_private_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
