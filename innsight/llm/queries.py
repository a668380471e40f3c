"""Corpus jobs over a data folder: each reads one whole table and returns its full result.

Functions take the session and the folder that holds ``documents``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import captures
from innsight.llm.exact_duplicates import exact_duplicates
from innsight.llm.languages import identify_languages
from innsight.llm.licences import licence_notices
from innsight.llm.line_rules import quality_rules
from innsight.llm.near_duplicates import near_duplicate_groups
from innsight.llm.prefix_bpe import token_digests
from innsight.llm.private_data import private_data
from innsight.llm.section_tokens import section_tokens
from innsight.llm.sequence_packing import pack_documents
from innsight.llm.similar_sets import similar_documents
from innsight.llm.source_divergence import source_divergence
from innsight.llm.vector_codes import vector_codes, with_label_error
from innsight.session import checkpoint_root
from innsight.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    return quality_rules(documents(spark, folder))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents with equal text stays."""
    return exact_duplicates(documents(spark, folder))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared checkpoint folder; return their index.

    Pages carry no capture time; they count as fetched one a second in the order of their ids.
    """
    pages = spark.read.parquet(table_path(folder, "pages"))
    archives = f"{checkpoint_root(spark)}/captures-{uuid.uuid4().hex}"
    captured_at = F.timestamp_seconds(F.coalesce(F.pmod("page_id", F.lit(10**9)), F.lit(0)))
    return captures.capture_history(pages, archives, captured_at)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licence_notices(documents(spark, folder))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return private_data(documents(spark, folder))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(documents(spark, folder))


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as the whole document is encoded."""
    return section_tokens(documents(spark, folder))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into training sequences."""
    return pack_documents(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return token_digests(documents(spark, folder))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words depart from its language and from the other sources."""
    return source_divergence(documents(spark, folder))


def document_similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share most of their word pairs, for every document."""
    return similar_documents(documents(spark, folder))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, and the summed error of its label."""
    codes = with_label_error(vector_codes(spark.read.parquet(table_path(folder, "embeddings"))))
    return codes.select("vec_id", "code", F.col("error").try_cast("long").alias("error"),
                        F.col("label_error").try_cast("long").alias("label_error"), "codebooks_sha256")
