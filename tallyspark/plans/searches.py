"""Queries about what users searched for, and what their searches find."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.text import token_array
from tallyspark.sources.tables import corpus_files, search_terms, word_lines
from tallyspark.sources.workspace import fresh_path, require_new


def _phrases(terms: DataFrame) -> DataFrame:
    """``terms`` with the ``words`` of each term and the ``phrase`` they make; blank terms are left out."""
    worded = terms.withColumn("words", token_array("term")).where(F.size("words") > 0)
    return worded.withColumn("phrase", F.array_join("words", " "))


def build_word_index(spark: SparkSession, data_dir: str, index_dir: str) -> None:
    """Save how often each token stands in each word file, and the length of every file.

    Rows are sorted by token within each part, so a search for a few tokens reads only
    the row groups that can hold them.
    """
    require_new(spark, index_dir)
    counts = op.word_count(op.tokenize(word_lines(spark, data_dir), keep=("file_id",)), by=("file_id",))
    counts.repartition("token").sortWithinPartitions("token").write.parquet(f"{index_dir}/tokens")
    saved = spark.read.schema(counts.schema).parquet(f"{index_dir}/tokens")
    saved.groupBy("file_id").agg(F.sum("freq").alias("length")).write.parquet(f"{index_dir}/files")


def search_index(terms: DataFrame, index_dir: str, best: int = 10) -> DataFrame:
    """The ``best`` files for each distinct phrase of ``terms``, by BM25 (k1 = 1.2, b = 0.75).

    Only the saved index is read, never the text.
    """
    spark = terms.sparkSession
    files = spark.read.schema("file_id BIGINT, length BIGINT").parquet(f"{index_dir}/files")
    index = spark.read.schema("file_id BIGINT, token STRING, freq BIGINT").parquet(f"{index_dir}/tokens")
    n_files, mean_length = files.agg(F.count(F.lit(1)), F.avg("length")).first()
    wanted = _phrases(terms).select("phrase", F.explode(F.array_distinct("words")).alias("token")).distinct()
    held = index.join(wanted.select("token").distinct(), "token")
    spread = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n_files) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    fit = 2.2 * F.col("freq") / (F.col("freq") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    weights = held.join(spread, "token").join(files, "file_id").select("token", "file_id", (rarity * fit).alias("weight"))
    scores = weights.join(wanted, "token").groupBy("phrase", "file_id").agg(F.sum("weight").alias("score"))
    order = Window.partitionBy("phrase").orderBy(F.round("score", 9).desc(), "file_id")
    return scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best).select(
        "phrase", "place", "file_id", "score"
    )


def ranked_file_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten word files that match each search best, from an index saved in a new folder."""
    index_dir = fresh_path(spark, "word_index")
    build_word_index(spark, data_dir, index_dir)
    return search_index(search_terms(spark, data_dir), index_dir)


def search_bursts(spark: SparkSession, data_dir: str, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Searches for one phrase that follow each other in less than ``gap``, as one row per burst."""
    in_order = Window.partitionBy("phrase").orderBy("asked_at")
    since = F.unix_micros("asked_at") - F.unix_micros(F.lag("asked_at").over(in_order))
    opens = F.coalesce(since >= gap // timedelta(microseconds=1), F.lit(True)).cast("int")
    searches = _phrases(search_terms(spark, data_dir)).select("phrase", "asked_at").withColumn("opens", opens)
    # Searches at one moment share a frame, so they are in one burst whatever their order.
    numbered = searches.withColumn("burst", F.sum("opens").over(in_order))
    return numbered.groupBy("phrase", "burst").agg(
        F.min("asked_at").alias("started_at"), F.max("asked_at").alias("ended_at"), F.count(F.lit(1)).alias("n_searches")
    ).drop("burst")


def search_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every search would have found in the deliveries that had arrived when it was asked.

    A delivery counts from its arrival until the next one of its path. So each file adds
    its matches to a term at one time and takes them back at another. These changes are
    added up between the moments at which the term was asked, of which there are few,
    and then from moment to moment. Files and searches are never paired.
    """
    terms = search_terms(spark, data_dir)
    by_arrival = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    deliveries = corpus_files(spark, data_dir).select(
        "file_id", "arrived_at", F.lead("arrived_at").over(by_arrival).alias("replaced_at")
    )
    asked = terms.where("term IS NOT NULL").groupBy("term").agg(F.array_sort(F.collect_set("asked_at")).alias("moments"))
    lines = word_lines(spark, data_dir).dropDuplicates(["file_id", "offset"])
    matches = op.tokenize(lines, keep=("file_id",)).join(asked.select(F.col("term").alias("token")), "token", "left_semi")
    counts = op.word_count(matches, by=("file_id",)).withColumnRenamed("token", "term").join(deliveries, "file_id")
    changes = F.explode(F.array(
        F.struct(F.col("arrived_at").alias("at"), F.col("freq").alias("change")),
        F.struct(F.col("replaced_at").alias("at"), (-F.col("freq")).alias("change")),
    ))
    dated = counts.select("term", changes.alias("c")).select("term", "c.*").where("at IS NOT NULL").join(asked, "term")
    first = F.get(F.filter("moments", lambda moment: moment >= F.col("at")), F.lit(0))
    steps = dated.select("term", first.alias("asked_at"), "change").where("asked_at IS NOT NULL")
    steps = steps.groupBy("term", "asked_at").agg(F.sum("change").alias("change"))
    moments = asked.select("term", F.explode("moments").alias("asked_at")).join(steps, ["term", "asked_at"], "left")
    found = moments.withColumn("freq", F.sum("change").over(Window.partitionBy("term").orderBy("asked_at")))
    return terms.join(found.where("freq > 0"), ["term", "asked_at"]).select("term_id", "term", "asked_at", "freq")
