"""From raw documents to token ids: filter, deduplicate, mix, encode.

``STAGES`` are applied in order.  Each takes ``(spark, docs, folder)``, where
``folder`` holds the other tables, and returns what the next one works on; all
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import bpe, compression_quality, exact_copies, mixing, near_texts
from slotwise.llm.common import stored
from slotwise.llm.queries import in_fold, vocabulary
from slotwise.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad text."""
    labels = read_table(spark, folder, "labels").filter(~in_fold("doc_id", 3))
    return compression_quality.keep_good(docs, compression_quality.train(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its word shingles."""
    return near_texts.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that holds the sources' target weights."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with a digest of what they decode to.

    Files are not always read in the order they were written in; sorting by
    ``slot`` and ``turn`` restores the mixed order.
    """
    placed = mixing.place_documents(docs).select(F.struct("doc_id", "mix.slot", "mix.turn").alias("document"), "text")
    decoded = bpe.encode_texts(placed, vocabulary(), id_column="document", decoded=True)
    return decoded.select("document.*", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.  What a stage returns is
    written to the shared storage and read again for the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
