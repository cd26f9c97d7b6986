"""Ready-to-run jobs over a folder of stored tables, one for each operator.

Each takes (spark, tables_dir), reads whole tables and returns one DataFrame. Vocabulary
files come from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlink.llm import exact_copies, filter_audit, licenses, mixing, piece_coding, quality, repeated_text, shingle_join, token_counts, toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from heuristics without labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.learn_quality(docs)).select("doc_id", "quality_score")


def license_finds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice or text in the documents, with coverage and place."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them, held_out, is kept out of all learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, repeats counted."""
    planned = mixing.plan_copies(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document in a byte-level vocabulary."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return shingle_join.link_similar(docs).select("doc_id", "n_shingles", "component_id")


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each document among its exact copies."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_copies.mark_copies(docs).select("doc_id", *exact_copies.RESULT)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document under merge-dropout, checked by decoding them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = piece_coding.encode_pieces(docs, vocabulary("piece_bpe_32k.model", tokenizer_dir))
    return coded.select("doc_id", "piece_ids", "n_pieces", "decoded_equal")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source in every order, and what labelled documents that costs."""
    checked = filter_audit.check_documents(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    labels = table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    weights = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_audit.audit_filters(checked.join(labels, "id", "left"), [*"ABCDE"], weights=weights)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur elsewhere."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    found = repeated_text.remove_repeats(docs)
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_text")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_text", 256).alias("kept_sha256"),
    )
