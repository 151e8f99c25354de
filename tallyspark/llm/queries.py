"""Each operator applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bpe import encode_documents, read_ranks
from tallyspark.llm.decontamination import contamination
from tallyspark.llm.fingerprints import fingerprint_documents
from tallyspark.llm.language_model import score_texts
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.repeated_lines import drop_repeated_lines
from tallyspark.llm.sharding import assign_shards
from tallyspark.llm import quality, toxicity
from tallyspark.llm.url_filters import filter_urls
from tallyspark.llm.vector_codes import codebook_digest, compress_vectors
from tallyspark.llm.warc import archived_payloads, payload_chunks, write_archives
from tallyspark.sources.workspace import fresh_path

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies together."""
    placed = assign_shards(_table(spark, data_dir, "documents"), 24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark passages of 13 words, and how much of them does."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    pages = _table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")
    )
    path = fresh_path(spark, "archives")
    write_archives(payload_chunks(pages), path)
    return archived_payloads(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encode_documents(_table(spark, data_dir, "documents"), ranks, decode=True)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy."""
    return fingerprint_documents(_table(spark, data_dir, "documents"))


def _remainder(modulus: int) -> Column:
    """CRC-32 of the document id's digits, modulo ``modulus``: which fold a document is in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(4) == 2
    model = toxicity.train(documents, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(5) == 0
    model = quality.train(documents, _table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    documents, held_out = _table(spark, data_dir, "documents"), _remainder(7) == 2
    scores = score_texts(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with a digest of the codebooks."""
    coded, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"))
    return coded.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines that it shares with at least four others."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents"), min_chars=40, min_documents=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
