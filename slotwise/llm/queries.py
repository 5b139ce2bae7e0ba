"""The text jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

Each job applies one operator with production parameters to its whole table
and returns ids and figures; the operators themselves return texts, marks or
files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import bpe, compression_quality, exact_copies, language_model, licenses, main_text, mixing, near_texts, near_vectors, sharding, token_files
from slotwise.llm.common import stored
from slotwise.session import new_work_folder
from slotwise.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary(folder: str | None = None) -> str:
    """Path of the vocabulary file, by default below ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and statements in each document, with the best match."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    joined = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    base, more, places = F.col("phrases.label"), F.col("blocks.label"), F.col("phrases.word")
    best = F.array_max(F.concat(F.col("blocks.containment"), F.transform(places, lambda _: F.lit(1.0)), F.array(F.lit(0.0))))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(base, more).alias("labels"), best.alias("score"))


def in_fold(column: str, folds: int) -> Column:
    """Whether a row is held out: the CRC-32 of its id leaves 1 modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned without the held-out third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = compression_quality.train(docs, labels.filter(~in_fold("doc_id", 3)))
    scored = compression_quality.score_texts(docs, model)
    return scored.select("doc_id", in_fold("doc_id", 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that point almost the same way."""
    linked = near_vectors.link_vectors(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document comes when sources are mixed to target weights."""
    placed = mixing.place_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "source", "mix.block", "mix.slot", "mix.weight")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents")).select("doc_id", "copy.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each text's tokens, and digest of the decoded text."""
    decoded = bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary(), decoded=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return near_texts.group_texts(read_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each text, learned without the held-out fifth."""
    scored = language_model.score_texts(read_table(spark, folder, "documents"), ~in_fold("doc_id", 5))
    return scored.withColumn("held_out", in_fold("doc_id", 5)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the written token files."""
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary())
    read = token_files.read_token_files(spark, path)
    return read.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and position of each document when shards hold about the same
    number of bytes (a text's bytes and eight for its id)."""
    text = F.coalesce("text", F.lit(""))
    records = stored(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.slot_of("doc_id", "text").alias("virtual_slot")), "records")
    loads = stored(sharding.slot_loads(records, "virtual_slot", "size"), "loads")
    slot_map = sharding.SlotMap(spark, new_work_folder(spark, "slot-map"))
    slot_map.create(shards)
    slot_map.rebalance(loads, shards)
    placed = sharding.place_records(records, slot_map.read(), loads, "virtual_slot", ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "place.shard", F.col("place.position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
