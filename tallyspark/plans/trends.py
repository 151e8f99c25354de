"""How the delivered text and numbers change from hour to hour and from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.numbers import integer_value, real_value
from tallyspark.functions.times import hour_start, utc_day, utc_hour_number
from tallyspark.plans.deliveries import current_lines_job
from tallyspark.sources.tables import corpus_files, number_lines, word_lines
from tallyspark.sources.workspace import fresh_path, require_new


def word_stretches(tokens: DataFrame, hours: int) -> DataFrame:
    """Over which hours each word's counts stay the same: ``first`` up to ``stop``, with the counts ``n`` and ``b``.

    ``tokens`` holds the hour in which each token was ``written``. An hour looks back on
    the ``hours`` before it (``n``) and on as many before those (``b``), so a word's counts
    change only when an hour of writing enters either stretch or leaves it.
    """
    changes = [(1, F.col("freq"), F.lit(0)), (hours + 1, -F.col("freq"), F.col("freq")), (2 * hours + 1, F.lit(0), -F.col("freq"))]
    change = F.explode(F.array(*(
        F.struct((F.col("written") + later).alias("first"), newer.cast("long").alias("newer"), older.cast("long").alias("older"))
        for later, newer, older in changes
    )))
    # Brought together by word before there is a row for each change.
    counts = op.word_count(tokens, by=("written",)).repartition("token")
    moves = counts.select("token", change.alias("change")).select("token", "change.*")
    in_order = Window.partitionBy("token").orderBy("first")
    counted = moves.select(
        "token", "first", F.lead("first").over(in_order).alias("stop"),
        F.sum("newer").over(in_order).alias("n"), F.sum("older").over(in_order).alias("b"),
    )
    return counted.where("stop > first AND n + b > 0")


def trending_words(spark: SparkSession, data_dir: str, hours: int = 24, best: int = 10) -> DataFrame:
    """For every full hour, the words whose share of the last ``hours`` rose most against those before.

    A score follows from the hour and a word's two counts, so it is worked out once for all
    words with the same counts. Only words whose counts reach an hour's best places are ranked.
    """
    files = corpus_files(spark, data_dir).where("written_at IS NOT NULL").select("file_id", utc_hour_number("written_at").alias("written"))
    path = fresh_path(spark, "trending_words")
    stretches = word_stretches(op.tokenize(word_lines(spark, data_dir).join(files, "file_id"), keep=("written",)), hours)
    stretches.write.parquet(f"{path}/stretches")
    stretches = spark.read.schema(stretches.schema).parquet(f"{path}/stretches")
    alike = ["first", "stop", "n", "b"]
    each_hour = F.explode(F.sequence("first", F.col("stop") - 1)).alias("hour")
    sums = stretches.groupBy("first", "stop").agg(F.sum("n").alias("n"), F.sum("b").alias("b")).select("n", "b", each_hour)
    totals = sums.groupBy("hour").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    kinds = stretches.where("n > 0").select(*alike).distinct().select(*alike, each_hour)
    n, b, all_n, all_b = (F.col(c).cast("double") for c in ("n", "b", "all_n", "all_b"))
    expected = all_n * (n + b) / (all_n + all_b)
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n", "all_b", "b", "all_n")]
    # There is one row of totals for each hour.
    rising = kinds.join(F.broadcast(totals), "hour").where(exact[0] * exact[1] > exact[2] * exact[3])
    scored = rising.select("hour", *alike, ((n - expected) * (n - expected) / expected).alias("score"))
    by_score = Window.partitionBy("hour").orderBy(F.desc("score"))
    leading = scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= best).drop("rank")
    # Saved, so that its true size decides how it is joined.
    leading.write.parquet(f"{path}/leading")
    leading = spark.read.schema(leading.schema).parquet(f"{path}/leading")
    order = Window.partitionBy("hour").orderBy(F.desc("score"), "token")
    top = stretches.join(leading, alike).withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)
    return top.select(hour_start("hour").alias("hour"), "place", "token", "n", "b", "score")


def number_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest gap between the distributions of each day's numbers and the previous day's (Kolmogorov-Smirnov)."""
    days = corpus_files(spark, data_dir).where("written_at IS NOT NULL").select("file_id", utc_day("written_at").alias("day"))
    tokens = op.tokenize(number_lines(spark, data_dir), keep=("file_id",))
    values = tokens.select("file_id", real_value("token").alias("x")).where("x IS NOT NULL")
    counts = values.groupBy("file_id", "x").count().join(days, "file_id").groupBy("day", "x").agg(F.sum("count").alias("freq"))
    in_order = Window.orderBy("day")  # one small row for each day
    sizes = counts.groupBy("day").agg(F.sum("freq").alias("size")).select(
        "day", "size", *(pick(c).over(in_order).alias(f"{name}_{c}") for name, pick in (("previous", F.lag), ("next", F.lead)) for c in ("day", "size"))
    )
    own = counts.select("day", "x", F.col("freq").alias("own"), F.lit(0).cast("long").alias("other"))
    other = counts.join(sizes.select("day", "next_day"), "day").where("next_day IS NOT NULL").select(
        F.col("next_day").alias("day"), "x", F.lit(0).cast("long").alias("own"), F.col("freq").alias("other")
    )
    both = own.unionByName(other).groupBy("day", "x").agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
    summed = op.running_totals(both, "day", "x", ("own", "other")).join(sizes, "day").where("previous_day IS NOT NULL")
    gap = F.abs(F.col("own") / F.col("size") - F.col("other") / F.col("previous_size"))
    return summed.groupBy("day", "previous_day").agg(F.max(gap).alias("distance"))


def save_vocabulary_sketches(spark: SparkSession, data_dir: str, output: str, log_entries: int = 14) -> None:
    """Save one theta sketch of the distinct tokens of each day, of at most ``2 ** log_entries`` hashes.

    Sketches are merged in two levels, so that no task merges those of all partitions.
    """
    days = corpus_files(spark, data_dir).where("written_at IS NOT NULL").select("file_id", utc_day("written_at").alias("day"))
    tokens = op.tokenize(word_lines(spark, data_dir).join(days, "file_id"), keep=("day",))
    bucket = F.pmod(F.spark_partition_id(), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))).alias("bucket")
    parts = tokens.select("day", "token", bucket).groupBy("day", "bucket").agg(F.theta_sketch_agg("token", log_entries).alias("sketch"))
    parts.groupBy("day").agg(F.theta_union_agg("sketch", log_entries).alias("sketch")).write.parquet(output)


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words that any two days share, and that either has, from saved sketches.

    The standard error is below 1 % of the words that either day has.
    """
    path = fresh_path(spark, "vocabulary_sketches")
    save_vocabulary_sketches(spark, data_dir, path)
    sketches = spark.read.schema("day DATE, sketch BINARY").parquet(path)
    later = sketches.select(F.col("day").alias("other_day"), F.col("sketch").alias("other"))
    return sketches.join(later, F.col("day") < F.col("other_day")).select(
        "day",
        "other_day",
        F.theta_sketch_estimate(F.theta_union("sketch", "other", 14)).alias("n_either"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "other")).alias("n_shared"),
    )


def daily_report_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """One row per UTC day of writing over each path's newest delivery, saved under ``report``.

    It holds the most frequent word, and the largest, the mean and the numbers of
    distinct integers. Number tokens that are not integers go to ``quarantine``.
    """
    require_new(spark, output_dir)
    days = corpus_files(spark, data_dir).select("file_id", utc_day("written_at").alias("day"))
    lines = current_lines_job(spark, data_dir, f"{output_dir}/current").join(days, "file_id")
    top = op.top_word(op.word_count(op.tokenize(lines.where("kind = 'words'"), keep=("day",)), by=("day",)), by=("day",))
    tokens = op.tokenize(lines.where("kind = 'numbers'"), keep=("file_id", "offset", "day"), with_pos=True)
    tokens = tokens.withColumn("n", integer_value("token"))
    tokens.where("n IS NULL").select("file_id", "offset", "pos", "token").write.parquet(f"{output_dir}/quarantine")
    values = tokens.where("n IS NOT NULL").groupBy("day", "n").agg(F.count(F.lit(1)).alias("freq"))
    total = F.sum(F.col("n").cast("decimal(19,0)") * F.col("freq").cast("decimal(19,0)")).cast("double")
    numbers = values.groupBy("day").agg(
        F.max("n").alias("largest"), (total / F.sum("freq")).alias("average"), F.count(F.lit(1)).alias("uniques"),
        F.count_if(F.col("n") % 2 == 0).alias("n_even"), F.count_if(F.col("n") % 2 != 0).alias("n_odd"),
    )
    # A day has at most one row of either kind; the unknown day is a day as well.
    words = top.select("day", F.col("token").alias("top_word"), F.col("freq").alias("top_freq"))
    both = words.unionByName(numbers, allowMissingColumns=True)
    report = both.groupBy("day").agg(
        *(F.max(c).alias(c) for c in ("top_word", "top_freq", "largest", "average")),
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("uniques", "n_even", "n_odd")),
    )
    report.write.parquet(f"{output_dir}/report")
    return spark.read.schema(report.schema).parquet(f"{output_dir}/report")


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report over a data folder, saved in a new folder."""
    return daily_report_job(spark, data_dir, fresh_path(spark, "daily_report"))
