"""Corpus jobs over a folder that holds ``<table>.parquet`` for each table.

Each job reads whole tables, applies one operator to every row and returns one row per
document, vector, conversation or piece, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import scratch_path
from pitwall.llm.chat import format_chats, parse_chats
from pitwall.llm.chat_repair import repair_conversations
from pitwall.llm.exact_copies import exact_copies, text_digest
from pitwall.llm.line_quality import fit_quality, score_quality
from pitwall.llm.mixing import mix_sources
from pitwall.llm.near_lines import drop_near_lines
from pitwall.llm.near_texts import near_duplicates
from pitwall.llm.near_vectors import near_vectors
from pitwall.llm.packing import pack_documents
from pitwall.llm.secret_spans import find_secrets, fit_ratio, sample_counts
from pitwall.llm.token_files import read_token_files, write_token_files
from pitwall.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is 0.93 or more, by label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(_documents(spark, folder), width=4, per_cent=85)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, and the digest of every text."""
    docs = _documents(spark, folder)
    docs = docs.select("doc_id", "text", text_digest(F.col("text")).alias("text_sha256"))
    return exact_copies(docs, carry=["text_sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations and of their loss mask, read back from formatted text."""

    def text_of(turn):
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    chats = parse_chats(format_chats(turns))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", text_of), "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in newly written token files."""
    path = scratch_path(spark, "token-files")
    write_token_files(_documents(spark, folder), path, tokenizer_path(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 1,024 tokens."""
    pieces = pack_documents(_documents(spark, folder), tokenizer_path(), end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later near copies of lines taken out."""
    return drop_near_lines(_documents(spark, folder)).select("doc_id", "text", "n_lines", "n_removed")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    docs = _documents(spark, folder)
    found = find_secrets(docs, fit_ratio(*sample_counts(docs)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_rule = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(by_rule).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        number("random"),
    )


def _held_out():
    """True for a fifth of the ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned without a fifth of the ids."""
    docs, labels, held_out = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), _held_out()
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned without a fifth of the ids."""
    docs, labels, held_out = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), _held_out()
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def repaired_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of every conversation of both tables."""
    chats = repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    digest = F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
    return chats.withColumn("repaired_sha256", digest).drop("repaired")
