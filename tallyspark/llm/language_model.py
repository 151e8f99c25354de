"""Text likelihood under a hidden Markov language model.

Latent states emit symbols: each of the most frequent words is one, and their number
grows with the square root of the training tokens. The other words share symbols by
their last letters, and every text closes with an end token. Within a shared symbol a word is as likely as its count in the training
texts, with one added, so every word has a probability, unseen ones too.

The states are trained by Baum-Welch: each partition returns expected counts for
its texts, Spark adds them up, and the driver only sees the sums, whose size is
set by the number of symbols. Steps go on until the likelihood settles. Counts of rare words stay in a table and are joined
to the texts that use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import Scratch
from tallyspark.llm.wordhash import mix, text_slices, word_hashes

STATES = 8
#: Frequent words whose counts every task holds, at least.
LEXICON = 65_536
#: Words with a symbol of their own: this many, or twice the root of the number of tokens if that is more.
OWN_WORDS = 8192
#: Symbols that other words share; the end and the frequent words follow them.
TAILS = 256
END = TAILS
#: Training texts are worked on in pieces side by side. A piece also sees so many tokens of
#: the pieces around it, after which a chain has forgotten where it came from.
SEGMENT, MARGIN = 1024, 32
#: Training ends when a step raises the log-likelihood of all training texts by less than this share.
SETTLED = 1e-4


class Lexicon(NamedTuple):
    hashes: np.ndarray  # sorted
    symbols: np.ndarray  # 0 for words without a symbol of their own
    log_counts: np.ndarray
    log_sizes: np.ndarray  # of the shared symbols: tokens, words and one for the unseen
    end_count: int


class Chain(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row for each symbol


def _tail_class(tails: np.ndarray) -> np.ndarray:
    return (mix(tails) % np.uint64(TAILS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
        words, tails, counts = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(words)
        first = np.flatnonzero(np.diff(words[order], prepend=~words[order[:1]]))
        return words[order][first], tails[order][first], np.add.reduceat(counts[order], first)

    def rows(parts: list) -> pa.RecordBatch:
        words, tails, counts = merged(parts)
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(tails), pa.array(counts)], names=["word", "tail", "n"])

    held = []
    for part in text_slices(batches):
        tails: list[np.ndarray] = []
        words, _ = word_hashes(part.column("text"), tails)
        if len(words):
            held.append(merged([(words, _tail_class(tails[0]), np.ones(len(words), np.int64))]))
        if len(held) == 16:
            yield rows(held)
            held = []
    if held:
        yield rows(held)


def _to_symbols(lexicon: Lexicon):
    """Rows (row, training, symbols, n_tokens, n_known, log_counts, log_sizes, rare words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found: list[np.ndarray] = []
            words, at = word_hashes(part.column("text"), found)
            tails = _tail_class(found[0]) if found else np.empty(0, np.int64)
            place = np.minimum(np.searchsorted(lexicon.hashes, words), max(0, len(lexicon.hashes) - 1))
            known = lexicon.hashes[place] == words if len(lexicon.hashes) else np.zeros(len(words), bool)
            own = np.zeros(len(words), bool)
            own[known] = lexicon.symbols[place[known]] > END
            symbols = tails.copy()
            symbols[own] = lexicon.symbols[place[own]]
            counts = np.zeros(len(words) + 1)
            counts[:-1][known] = lexicon.log_counts[place[known]]
            sizes = np.zeros(len(words) + 1)
            sizes[:-1][~own] = lexicon.log_sizes[tails[~own]]
            shared = np.zeros(len(words) + 1)  # counts that also matter within shared symbols
            shared[:-1][~own] = counts[:-1][~own]
            sums = [np.concatenate([[0], np.cumsum(v)]) for v in (counts, shared - sizes, np.append(known, False))]
            per_text = [v[at[1:]] - v[at[:-1]] for v in sums]
            ended = np.insert(symbols, at[1:], END).astype(np.uint32)
            bounds = at + np.arange(len(at))
            rare = words[~known].view(np.int64)
            rare_at = np.searchsorted(np.flatnonzero(~known), at)
            end_log = np.log10(lexicon.end_count + 1)
            yield pa.record_batch(
                [
                    part.column("row"),
                    part.column("training"),
                    pa.array([ended[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    pa.array(np.diff(bounds)),
                    pa.array(per_text[2].astype(np.int64) + (lexicon.end_count > 0)),
                    pa.array(per_text[0] + end_log),
                    pa.array(per_text[1]),
                    pa.ListArray.from_arrays(pa.array(rare_at.astype(np.int32)), pa.array(rare)),
                ],
                names=["row", "training", "symbols", "n_tokens", "n_known", "log_counts", "log_shares", "rare"],
            )

    return run


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("symbols")]


class Segment(NamedTuple):
    """A piece of a text: its symbols with those around it, and which of them are its own."""

    symbols: np.ndarray
    start: int
    end: int


def _segments(texts: list[np.ndarray]) -> list[Segment]:
    """Pieces that together own every token once. Only a text's first piece starts at 0."""
    found = []
    for text in texts:
        for at in range(0, len(text), SEGMENT):
            first, stop = max(0, at - MARGIN), min(len(text), at + SEGMENT)
            found.append(Segment(text[first : stop + MARGIN], at - first, stop - first))
    return found


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols by time and text, longest text first, and how many texts are still running at each time."""
    lengths = np.array([len(t) for t in texts])
    table = np.full((lengths.max(), len(texts)), END, np.uint32)
    for i, text in enumerate(texts):
        table[: len(text), i] = text
    return table, np.searchsorted(-lengths, -np.arange(lengths.max()), "left")


def log_likelihoods(chain: Chain, texts: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each sequence's probability, by the scaled forward recursion."""
    result = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    start = 0
    while start < len(order):  # texts of like lengths run side by side
        stop = start + max(1, min(4096, (1 << 22) // len(texts[order[start]])))
        part = order[start:stop]
        table, running = _padded([texts[i] for i in part])
        total, now = np.zeros(len(part)), np.tile(chain.start, (len(part), 1))
        for t, n in enumerate(running):
            now = (now[:n] @ chain.move if t else now[:n]) * chain.emit[table[t, :n]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:n] += np.log(scale)
        result[part] = total
        start = stop
    return result


def expected_counts(chain: Chain, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, float]:
    """Expected emissions (a row for each symbol), first states and below them moves between states, and the log-likelihood."""
    emissions, moves, likelihood = np.zeros((len(chain.emit), STATES)), np.zeros((STATES + 1, STATES)), 0.0
    segments = sorted(_segments(texts), key=lambda segment: -len(segment.symbols))
    for begin in range(0, len(segments), 2048):
        part = segments[begin : begin + 2048]
        table, running = _padded([segment.symbols for segment in part])
        starts, ends = (np.array(x) for x in list(zip(*part, strict=True))[1:])
        times = np.arange(len(table))[:, None]
        inside = (times >= starts) & (times < ends)
        first = np.where(starts[:, None] == 0, chain.start, 1 / STATES)
        ahead = np.zeros((*table.shape, STATES), np.float32)
        scales = np.ones(table.shape, np.float32)
        for t, n in enumerate(running):
            now = (ahead[t - 1, :n] @ chain.move if t else first) * chain.emit[table[t, :n]]
            scales[t, :n] = now.sum(axis=1)
            ahead[t, :n] = now / scales[t, :n, None]
        likelihood += float(np.log(scales[inside]).sum(dtype=np.float64))
        behind = np.ones((table.shape[1], STATES))
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            if t + 1 < len(running) and (m := running[t + 1]):
                seen = chain.emit[table[t + 1, :m]] * behind[:m] / scales[t + 1, :m, None]
                # A move belongs to the piece that owns the token it leads to.
                moves[1:] += chain.move * (ahead[t, :m].T @ (seen * inside[t + 1, :m, None]))
                behind[:m] = seen @ chain.move.T
            ahead[t, :n] *= behind[:n]
        moves[0] += ahead[0][starts == 0].sum(axis=0)
        for state in range(STATES):
            emissions[:, state] += np.bincount(table[inside], ahead[..., state][inside], len(emissions))
    return emissions, moves, likelihood


def updated(emissions: np.ndarray, moves: np.ndarray, shares: np.ndarray) -> Chain:
    """The chain that the expected counts suggest; ``shares`` of the symbols smooth rare ones."""
    emit = emissions + 5 * shares[:, None]
    moves = moves + 0.01
    return Chain(moves[0] / moves[0].sum(), moves[1:] / moves[1:].sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _partition_counts(chain: Chain):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(chain.emit) + STATES + 2, STATES))  # the last row holds the log-likelihood
        for batch in batches:
            if len(batch):
                emissions, moves, likelihood = expected_counts(chain, _texts(batch))
                total += np.vstack([emissions, moves, np.eye(1, STATES) * likelihood])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [pa.array(rows), *(pa.array(total[rows, k]) for k in range(STATES))],
            names=["item", *(f"s{k}" for k in range(STATES))],
        )

    return run


def _train(encoded: DataFrame, shares: np.ndarray) -> Chain:
    """Baum-Welch over all training texts, from a random chain that is the same for every layout of the table."""
    learned = encoded.where("training").select("symbols")
    random = np.random.default_rng(11)
    emissions = shares[:, None] * random.uniform(0.5, 1.5, (len(shares), STATES))
    chain = updated(emissions, np.ones((STATES + 1, STATES)) + 50 * np.eye(STATES + 1, STATES, -1), shares)
    columns = [f"s{k}" for k in range(STATES)]
    schema = "item long, " + ", ".join(f"{c} double" for c in columns)
    before = -np.inf
    while True:
        counted = learned.mapInArrow(_partition_counts(chain), schema)
        sums = counted.groupBy("item").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        total = np.zeros((len(shares) + STATES + 2, STATES))
        total[sums["item"].to_numpy(np.int64)] = sums[columns].to_numpy()
        likelihood = total[-1, 0]
        if not len(sums) or likelihood - before < SETTLED * abs(likelihood):
            return chain
        chain, before = updated(total[: len(shares)], total[len(shares) : -1], shares), likelihood


def _forward_rows(chain: Chain):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = log_likelihoods(chain, _texts(batch)) / np.log(10)
                yield pa.record_batch([batch.column("row"), pa.array(found)], names=["row", "sequence"])

    return run


def _build_lexicon(counts: DataFrame, end_count: int) -> tuple[Lexicon, np.ndarray, int, int]:
    """The lexicon, the share of every symbol, and the numbers of tokens and of distinct tokens."""
    tokens, words = np.zeros(TAILS, np.int64), np.zeros(TAILS, np.int64)
    for row in counts.groupBy("tail").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():
        tokens[row.tail], words[row.tail] = row.tokens, row.words
    n_tokens, n_words = int(tokens.sum()) + end_count, int(words.sum()) + (end_count > 0)
    owners = max(OWN_WORDS, int(2 * n_tokens**0.5))
    top = counts.orderBy(F.desc("n"), "word").limit(max(LEXICON, owners)).toPandas()
    hashes, n, tails = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top["tail"].to_numpy(np.int64)
    own = np.arange(len(n)) < owners
    np.subtract.at(tokens, tails[own], n[own])
    np.subtract.at(words, tails[own], 1)
    weights = 1.0 + np.concatenate([tokens, [end_count], n[own]])
    order = np.argsort(hashes.view(np.uint64))
    symbols = np.where(own, END + 1 + np.arange(len(n)), 0)
    lexicon = Lexicon(
        hashes.view(np.uint64)[order], symbols[order], np.log10(n + 1.0)[order], np.log10(tokens + words + 1.0), end_count
    )
    return lexicon, weights / weights.sum(), n_tokens, n_words


def score_texts(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``training`` is true.

    Returns one row per input row: the id, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability from smoothed token counts alone) and ``score`` (log10 probability
    under the model). Null, empty and blank texts are the end token alone. Ids may be
    null or repeat. Without training rows all symbols are equally likely.
    """
    scratch = Scratch(documents.sparkSession, "language-model")
    texts = documents.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    counted = texts.where("training").select("text").mapInArrow(_count_words, "word long, tail long, n long")
    counts = scratch.save(counted.groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n")))
    lexicon, shares, tokens, words = _build_lexicon(counts, texts.where("training").count())
    # The row number ties the parts of a text's score together, whatever its id is.
    numbered = texts.withColumn("row", F.struct(F.monotonically_increasing_id().alias("at"), "id"))
    row_type = numbered.schema["row"].dataType.simpleString()
    encoded = scratch.save(
        numbered.select("row", "training", "text").mapInArrow(
            _to_symbols(lexicon),
            f"row {row_type}, training boolean, symbols binary, n_tokens long, n_known long, log_counts double, "
            "log_shares double, rare array<long>",
        )
    )
    chain = _train(encoded.select("training", "symbols"), shares)
    sequences = encoded.select(F.col("row.at").alias("row"), "symbols").mapInArrow(_forward_rows(chain), "row long, sequence double")
    rare = encoded.select(F.col("row.at").alias("row"), F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count("*").alias("rare_known"))
    parts = encoded.drop("symbols", "rare", "training").withColumns({"id": F.col("row.id"), "row": F.col("row.at")})
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return parts.join(sequences, "row").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_log - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        (F.col("sequence") + F.col("log_shares") + rare_log).alias("score"),
    )
