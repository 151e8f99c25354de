"""Words of a corpus grouped with the spelling that was probably meant.

Two words are near if one inserted, deleted or replaced character turns one into the
other. That is so exactly if their common prefix and common suffix together reach the
length of the longer word less one. The words are laid out as padded tables of code
points, and blocks of rows are compared with each other at once.

Only words that can be near meet in a block. Of three equal pieces of a word, one edit
leaves two whole, so near words agree in their first two thirds, their last two thirds
or their first and last third. Words with such a part in common form a group. Small
groups share a task; a large one is cut into blocks, and every pair of blocks is a task
of its own. Pairs of words never leave a task unless they are near.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import Scratch
from tallyspark.llm.wordhash import text_slices

#: A word is a run of Latin letters, accented ones included; only A-Z are lower-cased.
WORD = r"[A-Za-zÀ-ÿ]+"
PIECES = 3
#: Words of one group that a task compares with as many others.
BLOCK = 1024
#: Rows that share a task.
TASK_ROWS = 16_384
#: Rows compared at once, and code points held for them.
_TILE, _HELD = 128, 1 << 21
#: Distinct words counted in a task before they are sent on.
_COUNTED = 500_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word = re.compile(WORD)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts: Counter[str] = Counter()
    for part in text_slices(batches):
        for text in part.column("text").drop_null().to_pylist():
            # Lower-casing the UTF-8 bytes changes A-Z alone.
            counts.update(word.findall(text.encode().lower().decode()))
        if len(counts) > _COUNTED:
            yield rows(counts)
            counts = Counter()
    yield rows(counts)


def count_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` of every distinct ``word`` of the texts."""
    texts = documents.select(F.col(text_col).alias("text"))
    return texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _grouped(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Each word once for every group it is in, dealt to tasks: task, side, shape, key, word and n.

    ``shape`` holds the length of the shorter word and which pieces agree.
    """
    shorter = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("shorter")
    words = words.select("word", "n", shorter)
    size = F.floor(F.col("shorter") / PIECES).cast("int")
    whole = [
        F.struct(
            (F.col("shorter") * PIECES + i).alias("shape"),
            F.xxhash64("shorter", F.lit(i), F.substring("word", F.lit(1), size * i),
                       F.expr(f"right(word, {PIECES - 1 - i} * floor(shorter / {PIECES}))")).alias("key"),
        )
        for i in range(PIECES)
    ]
    members = words.select("word", "n", F.explode(F.array(*whole)).alias("g")).select("g.*", "word", "n")
    sizes = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    sizes = scratch.save(sizes.withColumn("blocks", F.ceil(F.col("members") / BLOCK)))
    tasks = max(1, (sizes.agg(F.sum("members")).first()[0] or 0) // TASK_ROWS)
    placed = members.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    columns = ["shape", "key", "word", "n"]
    small = placed.where("blocks = 1").select(F.pmod("key", F.lit(tasks)).alias("task"), F.lit(0).alias("side"), *columns)
    # A block meets itself and every other one: once as rows, where it comes first, and once as columns.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    large = placed.where("blocks > 1").select("own", other, *columns).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        *columns,
    )
    return small.unionByName(large)


def _code_points(words: list[str]) -> np.ndarray:
    """A row of code points for each word, padded with zeros and one more zero at the end."""
    width = max(map(len, words)) + 1
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def near_pairs(words: list[str], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of different words are near, and the length of each pair's common suffix."""
    ahead, back = _code_points(words), _code_points([word[::-1] for word in words])
    longer = np.maximum(*(np.array([len(word) for word in words])[side] for side in (left, right)))
    prefix, suffix = np.empty((2, len(left)), np.int64)
    step = max(1, _HELD // ahead.shape[1])
    for start in range(0, len(left), step):
        part = slice(start, start + step)
        for common, table in ((prefix, ahead), (suffix, back)):
            common[part] = (table[left[part]] != table[right[part]]).argmax(axis=1)
    return prefix + suffix >= longer - 1, suffix


def _compare(rows: pa.Table) -> pa.Table:
    """Near words of a task's groups, in both directions."""
    rows = rows.sort_by([("shape", "ascending"), ("key", "ascending")])
    shape, key, side, n = (rows.column(c).to_numpy() for c in ("shape", "key", "side", "n"))
    words = rows.column("word").to_pylist()
    lengths = np.array([len(word) for word in words])
    found = []
    for top in range(0, len(words), _TILE):
        rows_end = min(top + _TILE, len(words))
        for start in range(top, len(words), _TILE):
            end = min(start + _TILE, len(words))
            if (shape[start], key[start]) > (shape[rows_end - 1], key[rows_end - 1]):
                break
            same = (key[top:rows_end, None] == key[None, start:end]) & (shape[top:rows_end, None] == shape[None, start:end])
            same &= (side[top:rows_end, None] != side[None, start:end]) | (side[top:rows_end, None] == 0)
            left, right = np.nonzero(np.triu(same, 1) if start == top else same)
            left, right = left + top, right + start
            # Two words of the greater length belong to the group of that length.
            fits = np.minimum(lengths[left], lengths[right]) == shape[left] // PIECES
            left, right = left[fits], right[fits]
            if len(left):
                near, suffix = near_pairs(words[top:end], left - top, right - top)
                # A pair that meets in several groups counts in the one where most of the end agrees.
                piece = np.maximum(shape[left] // PIECES // PIECES, 1)
                near &= np.maximum(0, PIECES - 1 - suffix // piece) == shape[left] % PIECES
                found += [(left[near], right[near]), (right[near], left[near])]
    word, other = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ([], [])))
    column = rows.column("word").combine_chunks()
    return pa.table({"word": column.take(pa.array(word)), "near": column.take(pa.array(other)), "near_n": pa.array(n[other])})


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one. Each turn doubles the steps seen."""
    roots = scratch.save(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where("next IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_spellings(counts: DataFrame, min_chars: int = 7, min_count: int = 2, min_ratio: int = 10) -> DataFrame:
    """Link every word to the far more frequent word that it is probably a misspelling of.

    ``counts`` has a row (word, n) for each distinct word; words of fewer than
    ``min_chars`` code points or ``min_count`` occurrences are left out. Returns for each
    other word: ``form``, its most frequent near word (ties: first in code-point order)
    if that occurs at least ``min_ratio`` times as often, else null; ``root``, the word
    reached by following forms; ``n``; ``n_near``, the number of near words; and
    ``form_n``. Null words are left out, other columns ignored, and an empty table gives
    an empty result.
    """
    scratch = Scratch(counts.sparkSession, "spelling")
    words = scratch.save(counts.select("word", "n").where((F.length("word") >= min_chars) & (F.col("n") >= min_count)))
    tasks = _grouped(words, scratch).groupBy("task")
    links = tasks.applyInArrow(_compare, "word string, near string, near_n long")
    near = links.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    meant = F.col("near_n") >= min_ratio * F.col("n")
    found = scratch.save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meant, F.col("near")).alias("form"), F.when(meant, F.col("near_n")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL"), scratch)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
