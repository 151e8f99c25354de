"""Benchmark passages in training documents, found with DataFrame operations only.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z lower-cased. A benchmark item is the set of its windows of ``window`` words;
a shorter item is one window. A first scan counts how often each benchmark word
stands in the documents. A window can only occur around its rarest word, so a
second scan cuts the documents' windows around these words alone, looks their hashes up
in a broadcast set, and compares the words of all hits. A benchmark of any size takes
these two scans; only sets of more than ``MOST_BROADCAST`` windows are joined instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.scratch import Scratch

#: Windows whose hashes (8 bytes each) and rarest words are broadcast, at most.
MOST_BROADCAST = 1_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """The words of a text in order; null and wordless texts have none."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return _split(lowered)


def _split(text: Column) -> Column:
    """The words of a text with their case kept."""
    return F.coalesce(F.array_remove(F.split(text, _SEPARATORS), ""), F.array().cast("array<string>"))


def _windows(words: Column, size: Column) -> Column:
    """Runs of ``size`` words as (start, passage)."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i, size), " ").alias("passage")))


def contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every occurrence of a benchmark window: document id, first word (from 1), words, item_id."""
    scratch = Scratch(documents.sparkSession, "decontamination")
    items = benchmark.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    passages = items.select("item_id", size.alias("n"), F.explode(_windows(F.col("words"), size)).alias("w"))
    passages = scratch.save(passages.select("item_id", "n", "w.passage").distinct())
    # How often each benchmark word stands in the documents.
    parts = passages.select("passage", F.posexplode(F.split("passage", " ")).alias("place", "word"))
    present = documents.select(F.explode(benchmark_words(F.col(text_col))).alias("word"))
    # Counting before the join keeps a very common word from reaching one task in every occurrence.
    uses = present.groupBy("word").agg(F.count("*").alias("uses"))
    frequencies = uses.join(parts.select("word").distinct(), "word")
    rarest = parts.join(scratch.save(frequencies), "word", "left").groupBy("passage").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "place")).alias("rarest")
    )
    # A window with a word that no document has occurs nowhere.
    possible = passages.join(rarest.where("rarest.uses > 0"), "passage").select("*", "rarest.word", "rarest.place")
    possible = scratch.save(possible)
    few = possible.count() <= MOST_BROADCAST
    anchors, hashes = (
        F.broadcast(table) if few else table
        for table in (
            possible.select("word", "place", "n").distinct(), possible.select(F.xxhash64("passage").alias("hash")).distinct()
        )
    )
    known = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), benchmark_words(F.col(text_col)).alias("words")
    )
    # Exploding an expression, not the column, keeps Spark from splitting texts once more in a filter.
    standing = known.select("doc", "words", F.posexplode(F.concat("words", F.array().cast("array<string>"))).alias("at", "word"))
    start = F.col("at") - F.col("place") + 1
    inside = (start >= 1) & (start + F.col("n") - 1 <= F.size("words"))
    # Spark may cut a passage before it tests whether the window lies inside the text.
    passage = F.array_join(F.slice("words", F.greatest(start, F.lit(1)), F.col("n")), " ")
    windows = standing.join(anchors, "word").where(inside).select("doc", start.alias("start"), passage.alias("passage"))
    hits = windows.withColumn("hash", F.xxhash64("passage")).join(hashes, "hash", "left_semi")
    found = hits.join(possible.select("passage", "n", "item_id"), "passage")
    return found.select(F.col("doc").alias(id_col), "start", F.col("n").alias("words"), "item_id").distinct()


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How much of each document repeats benchmark passages.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside an
    occurrence of any window), ``item_ids`` (the items that occur, sorted as
    strings) and ``contaminated`` (at least ``max_share`` of the words are hit,
    and one at least). Null, empty and wordless texts have no words and are clean;
    so is every document when the benchmark is empty. Rows without an id are never
    marked. Rows that repeat an id with different texts share their hits.
    """
    scratch = Scratch(documents.sparkSession, "contamination")
    spans = scratch.save(contaminated_spans(documents, benchmark, window, id_col, text_col))
    ends = spans.groupBy(id_col, "start").agg(F.max(F.col("start") + F.col("words")).alias("end"))
    before = Window.partitionBy(id_col).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), "start")))
    hits = ends.select(id_col, fresh.alias("fresh")).groupBy(id_col).agg(F.sum("fresh").alias("n_hit"))
    items = spans.groupBy(id_col).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    found = scratch.save(hits.join(items, id_col))
    counted = documents.select(id_col, F.size(_split(F.col(text_col))).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, id_col, "left").select(
        id_col,
        "n_words",
        hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((hit > 0) & (hit >= F.lit(max_share).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    marked = contamination(documents, benchmark, **options).where("contaminated")
    id_col = options.get("id_col", "doc_id")
    return documents.join(marked.select(id_col).distinct(), id_col, "left_anti").select(*documents.columns)
