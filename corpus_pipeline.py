"""Turn raw documents into clean training tokens, one filter after another.

Every stage takes (spark, docs, data folder) and works on all documents that the
stage before kept. The last one returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import quality, toxicity
from tallyspark.llm.bpe import encode_documents, read_ranks
from tallyspark.llm.decontamination import remove_contaminated
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.scratch import Scratch

#: Documents at least this likely toxic go; so do those less likely good.
TOXIC, GOOD = 0.3, 0.3


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that a score comes back with the row."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labels does not find toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(_whole(docs), model, id_col="document")
    return scored.where(F.col("score") < TOXIC).select("document.*")


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labels finds good."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = quality.score_quality(_whole(docs), model, id_col="document")
    return scored.where(F.col("score") >= GOOD).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its runs of five words."""
    # Ids may repeat or be missing, so rows are told apart by a number of their own.
    numbered = docs.select(F.struct(*docs.columns).alias("document"), "text", F.monotonically_increasing_id().alias("row"))
    numbered = Scratch(spark, "copies").save(numbered)
    groups = near_duplicate_groups(numbered, id_col="row", shingle_words=5, similarity=0.8)
    return numbered.join(groups.where("NOT kept").select("row"), "row", "left_anti").select("document.*")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encode_documents(docs, ranks, decode=True)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmarks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written and read again."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
