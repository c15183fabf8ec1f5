"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ivrlake.llm import byte_bpe, chat, language_model, leaks, mixing, near_copies, pages, private_data, quality, secrets, tokens, turn_repair

TOKEN_LIMIT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return digests of its turns and learned text."""
    branches = chat.format_branches(chat.chain_replies(conversations))
    turns = chat.read_turns(F.col("formatted"))
    learned = chat.learned_text(F.col("formatted"), F.col("loss_spans"))
    return branches.select("tree", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repair_report(wanted: DataFrame, turns: DataFrame) -> DataFrame:
    """Repair ``turns`` and report faults, edits and a digest of the repaired turns for each ``wanted`` conversation.

    A wanted conversation without turns has no faults and needs no edits.
    """
    repaired = turn_repair.repair_conversations(turns)
    text = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    digests = repaired.select("conv_id", *counts, "audit", F.sha2(text, 256).alias("repaired_sha256"))
    return wanted.join(digests, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    counts = [secrets.number_of(F.col("secrets"), rank).alias(f"n_{p[0]}") for rank, p in enumerate(secrets.PATTERNS)]
    everything = F.array_sort(F.concat("secrets", "random_strings"))
    return found.select(
        "doc_id", *counts, F.sha2(secrets.spans_text(F.col("secrets")), 256).alias("base_sha256"), secrets.spans_text(everything).alias("spans")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, TOKEN_LIMIT).drop("text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests of their ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item it contains."""
    return leaks.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an evened-out mix of sources, with their places in the training order (``mix_order``)."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return language_model.score_held_out(_table(spark, folder, "documents"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"), words=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and the verdict of the weighed rules."""
    docs = _table(spark, folder, "documents")
    measured = quality.measured(docs.select("doc_id", "text")).drop("text").checkpoint()
    judged = quality.judge(measured, quality.fit_quality(measured))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col("measures")[n].alias(n) for n in names), "base_failed", "kept", "quality")


def documents_without_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced; ``n_chars`` follows the new text."""
    key = spark.conf.get("ivrlake.surrogateKey", "ivrlake")
    replaced = private_data.replace_private_data(_table(spark, folder, "documents"), key)
    return replaced.withColumn("n_chars", F.length("text").cast("long"))
