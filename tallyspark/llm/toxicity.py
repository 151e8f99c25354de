"""Toxic documents found by a subsequence string kernel.

Two phrases are alike if they share many subsequences of three letters; every
character skipped in between weakens a match, however many there are, so insults are
still recognised with characters inserted, separated or appended. Matches run across the
space between two words, so an insult made of ordinary words counts as well. A phrase's
matches are measured against its own size under the kernel, so spreading it out evenly
changes little. A support vector machine on this kernel is trained with Nystroem
landmarks. As the kernel is a product of explicit subsequence vectors, the trained
machine folds into one weight for each subsequence, and a text is scored in one pass.

Labels belong to documents, not to phrases. Sentences take the label of their document,
and are clean if a clean document holds them too. A sentence is as toxic as its strongest
phrase, a word or two neighbouring words. Training starts from the phrase of each
document that is found in toxic ones more than others are, and then repeatedly learns the
phrase that the machine itself finds strongest in every document. A phrase found on both
sides counts for the one that has more of it, and as far as it has more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.scratch import Scratch
from tallyspark.llm.wordhash import text_slices

#: Labelled documents of either class that are used for training, at most.
TRAINING_DOCUMENTS = 4000
LANDMARKS = 400
ROUNDS = 3
#: Weight of a match for every skipped character.
DECAY = 0.6
#: Letters scored at once, and those around them that still count: past these, a match weighs nothing in single precision.
_BLOCK, _MARGIN = 8192, 64

#: Added to the squared size of a phrase, so that letters very far apart still count for less.
_LEAST_SIZE = 0.01

#: Stands for the space within a phrase: a skipped character like any other sign.
_GAP = "_"
#: A single character before another one, as in words spelled out with spaces.
_SPELLED = re.compile(r"(?<!\S)(\S)\s(?=\S(?!\S))")

_SPACE, _SYMBOLS = 31, 32
# Letters a to z are symbols 1 to 26, other letters share 27 to 30, white space is 31, and
# everything else counts as a skipped character.
_SYMBOL = np.array([27 + i % 4 if chr(i).isalpha() else 0 for i in range(0x110000)], np.int8)
_SYMBOL[ord("a") : ord("z") + 1] = _SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[[0x20, *range(0x09, 0x0E)]] = _SPACE


class Model(NamedTuple):
    weights: np.ndarray  # one for each subsequence of three symbols, by its second, first and third
    bias: float
    slope: float  # of the probability in a document's strongest phrase
    offset: float


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _symbols(phrases: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all characters, and where each phrase begins and ends. Phrases hold characters, but no white space."""
    lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
    ends = np.cumsum(lengths + 1) - 1
    return _SYMBOL[_codes(" ".join(phrases))], ends - lengths, ends


def _letters(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters, their places and phrases, and the weight of skipping what is between each and the letter before."""
    at = np.flatnonzero((symbols > 0) & (symbols < _SPACE))
    begins = np.zeros(len(symbols), np.int32)
    begins[starts] = 1
    owner = np.cumsum(begins)[at] - 1
    near = np.zeros(len(at), np.float32)
    near[1:] = np.where(owner[1:] == owner[:-1], np.float32(DECAY) ** (np.diff(at) - 1).astype(np.float32), 0)
    return symbols[at], at, owner, near


def _carried(found: np.ndarray, link: np.ndarray) -> np.ndarray:
    """Add to every row what the rows before it hold, weakened by each link on the way."""
    reach = 1
    while reach < len(found) and link.max() > 1e-12:  # each turn doubles how far back rows are seen
        found[reach:] += link[reach:, None] * found[:-reach]
        link = np.concatenate([np.zeros(reach, np.float32), link[reach:] * link[:-reach]])
        reach *= 2
    return found


def _before(letters: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every letter, the weight of each symbol among all letters before it in its phrase, and the sum of squares."""
    found = np.zeros((len(letters), _SYMBOLS), np.float32)
    found[np.arange(1, len(letters)), letters[:-1]] = near[1:]
    link = near * np.float32(DECAY)
    return _carried(found, link), _carried(near[:, None] ** 2, link**2)[:, 0]


def _around(letters: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the symbols before and after every letter, and the sums of their squares."""
    before, squares = _before(letters, near)
    after, others = _before(letters[::-1], np.append(near[1:], np.float32(0))[::-1])
    return before, after[::-1], squares, others[::-1]


class Profiles(NamedTuple):
    """What the model finds in each of several words, and what is needed to join it to a neighbour.

    A subsequence that spans two words has one or two letters in the first. ``begun``
    and ``ended`` weigh the other word's symbols by what this word has of such
    subsequences; ``tails`` and ``heads`` are the weights of its own symbols.
    """

    totals: np.ndarray
    begun: np.ndarray
    ended: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    squares: np.ndarray  # of all subsequences, those begun and ended here, heads and tails

    @classmethod
    def of(cls, words: list[str], weights: np.ndarray) -> Profiles:
        symbols, starts, ends = _symbols(words)
        letters, at, owner, near = _letters(symbols, starts)
        decay = np.float32(DECAY)
        head = decay ** (at - starts[owner]).astype(np.float32)
        tail = decay ** (ends[owner] - 1 - at).astype(np.float32)
        totals = np.zeros(len(words), np.float32)
        begun, ended = np.zeros((2, len(words), _SYMBOLS), np.float32)
        squares = np.zeros((5, len(words)))
        for start in range(0, len(letters), _BLOCK):
            low, stop = max(0, start - _MARGIN), min(start + _BLOCK, len(letters))
            part, inner = slice(low, stop + _MARGIN), slice(start, stop)
            around = _around(letters[part], near[part])
            before, after, left, right = (x[start - low : stop - low] for x in around)
            middle = letters[inner]
            order = np.argsort(middle, kind="stable")
            bounds = np.searchsorted(middle[order], np.arange(_SYMBOLS + 1))
            found = np.zeros((2, len(middle), _SYMBOLS), np.float32)
            for symbol in np.flatnonzero(np.diff(bounds)):
                rows = order[bounds[symbol] : bounds[symbol + 1]]
                found[0, rows] = before[rows] @ weights[symbol]
                found[1, rows] = after[rows] @ weights[symbol].T
            first = np.flatnonzero(np.diff(owner[inner], prepend=-1))
            those = owner[inner][first]
            totals[those] += np.add.reduceat(np.einsum("ij,ij->i", found[0], after), first)
            begun[those] += np.add.reduceat(found[0] * tail[inner, None], first)
            ended[those] += np.add.reduceat(found[1] * head[inner, None], first)
            sizes = np.stack([left * right, left * tail[inner] ** 2, right * head[inner] ** 2])
            squares[:3, those] += np.add.reduceat(sizes, first, axis=1)
        place, cells = owner * _SYMBOLS + letters, len(words) * _SYMBOLS
        heads, tails = (np.bincount(place, x, cells).astype(np.float32).reshape(-1, _SYMBOLS) for x in (head, tail))
        squares[3:] = np.bincount(owner, head**2, len(words)), np.bincount(owner, tail**2, len(words))
        return cls(totals, begun, ended, heads, tails, squares)

    def words(self) -> np.ndarray:
        """Score of each word, without the model's bias."""
        return self.totals / np.sqrt(self.squares[0] + _LEAST_SIZE)

    def pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Score of each word of ``a`` followed by that of ``b``, with one character between them."""
        across = np.einsum("ij,ij->i", self.begun[a], self.heads[b]) + np.einsum("ij,ij->i", self.tails[a], self.ended[b])
        every, begun, ended, heads, tails = self.squares
        square = every[a] + every[b] + DECAY**2 * (begun[a] * heads[b] + tails[a] * ended[b])
        return (self.totals[a] + self.totals[b] + DECAY * across) / np.sqrt(square + _LEAST_SIZE)


def strongest_phrases(texts: Iterable[str | None], model: Model) -> list[tuple[float, str]]:
    """Score of the strongest phrase of every text, and that phrase.

    A phrase is a word, a run of single characters spelled out with spaces, or two of
    these in one sentence. A text without any has the model's bias and an empty phrase.
    """
    split = [_SPELLED.sub(rf"\1{_GAP}", (text or "").lower()).split() for text in texts]
    ends = np.cumsum([len(words) for words in split], dtype=np.int64)
    codes, distinct = pd.factorize(np.array(list(chain.from_iterable(split)), object))
    if not len(codes):
        return [(model.bias, "")] * len(split)
    profiles = Profiles.of(list(distinct), model.weights)
    alone = profiles.words()[codes]
    last = np.fromiter((word[-1] in ".!?" for word in distinct), bool, len(distinct))[codes]
    last[ends[ends > 0] - 1] = True
    joined = np.full(len(codes), -np.inf)
    inner = np.flatnonzero(~last)
    for start in range(0, len(inner), _BLOCK):
        part = inner[start : start + _BLOCK]
        joined[part] = profiles.pairs(codes[part], codes[part + 1])
    scores, found = np.maximum(alone, joined), []
    for words, end in zip(split, ends, strict=True):
        if not words:
            found.append((model.bias, ""))
            continue
        begin = end - len(words)
        best = int(scores[begin:end].argmax())
        size = 2 if joined[begin + best] > alone[begin + best] else 1
        found.append((float(scores[begin + best]) + model.bias, _GAP.join(words[best : best + size])))
    return found


def _strongest(model: Model, phrases: bool):
    """Rows (id, strongest score[, that phrase])."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores, names = zip(*strongest_phrases(part.column("text").to_pylist(), model), strict=True)
            columns = [part.column("id"), pa.array(scores, pa.float64())]
            if phrases:
                columns.append(pa.array(names, pa.string()))
            yield pa.record_batch(columns, names=["id", "strongest", "phrase"][: len(columns)])

    return run


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of all subsequences of each word, a row for each second letter, with the word and that letter."""
    symbols, starts, _ = _symbols(words)
    letters, _, owner, near = _letters(symbols, starts)
    before, after, squares, others = _around(letters, near)
    place = owner * _SYMBOLS + letters
    order = np.argsort(place, kind="stable")
    first = np.flatnonzero(np.diff(place[order], prepend=-1))
    pairs = (before[order, :, None] * after[order, None, :]).reshape(len(order), _SYMBOLS**2)
    found = np.add.reduceat(pairs, first) if len(first) else pairs
    size = np.sqrt(np.bincount(owner, squares * others, len(words)) + _LEAST_SIZE).astype(np.float32)
    owner, second = np.divmod(place[order][first], _SYMBOLS)
    found /= size[owner, None]
    return found, owner, second


def _kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Likeness of every word to every landmark; ``landmarks`` holds their subsequences by second letter."""
    result = np.zeros((len(words), landmarks.shape[2]), np.float32)
    for start in range(0, len(words), 1000):
        found, owner, second = _features(words[start : start + 1000])
        for symbol in np.unique(second):
            rows = second == symbol
            result[start + owner[rows]] += found[rows] @ landmarks[symbol]
    return result


def fit_machine(phrases: dict[str, float], penalty: float = 30.0) -> Model:
    """Support vector machine with squared hinge loss on phrases and the share of each that is toxic."""
    names, shares = list(phrases), np.array(list(phrases.values())) * 2.0 - 1
    labels = np.where(shares > 0, 1.0, -1.0)
    toxic, clean = ([w for w, y in zip(names, labels, strict=True) if y == side] for side in (1, -1))
    chosen = toxic[: LANDMARKS // 2] + clean[: LANDMARKS // 2]
    table = np.zeros((_SYMBOLS, _SYMBOLS**2, len(chosen)), np.float32)
    found, owner, second = _features(chosen)
    table[second, :, owner] = found
    values, vectors = np.linalg.eigh(_kernel(chosen, table).astype(float))
    use = values > 1e-6 * values.max()
    root = vectors[:, use] / np.sqrt(values[use])
    x = np.hstack([_kernel(names, table) @ root, np.ones((len(names), 1))])
    cost = penalty * np.abs(shares) * np.where(labels > 0, (labels < 0).sum() / max(1, (labels > 0).sum()), 1.0) ** 0.5
    w = np.zeros(x.shape[1])
    ridge = np.diag(np.append(np.ones(x.shape[1] - 1), 1e-3))
    for _ in range(25):  # Newton steps on the current margin violators
        inside = labels * (x @ w) < 1
        active = x[inside] * cost[inside][:, None]
        new = np.linalg.solve(ridge + active.T @ x[inside], active.T @ labels[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    fold = root @ w[:-1]
    # One symbol at a time, as the whole table in double precision takes 100 MB.
    weights = np.stack([part @ fold for part in table]).astype(np.float32).reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return Model(weights, float(w[-1]), 1.0, 0.0)


def _calibrated(model: Model, strongest: np.ndarray, toxic: np.ndarray, share: float) -> Model:
    """Logistic curve from scores to probabilities, weighted to the true share of toxic documents."""
    weight = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    target = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, w = np.column_stack([strongest, np.ones(len(strongest))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - target)) + 1e-3 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model._replace(slope=float(w[0]), offset=float(w[1]))


def _share(toxic: Column | int, count: Column | int, weight: float) -> Column | float:
    """Share of toxic documents among those that hold a phrase, with two clean documents added.

    What is found in one or two toxic documents may as well be among their many clean phrases.
    Each clean document counts for ``weight``, since fewer of them may have been drawn: in a
    sample with as many toxic as clean ones, ordinary words would seem toxic by chance.
    """
    return toxic / (toxic + (count - toxic + 2) * weight)


def _sentences(sample: DataFrame) -> DataFrame:
    """Distinct sentences with one document each, a clean one if there is any (id, toxic, sentence).

    Copies of a document say nothing new, and what clean documents say is not toxic.
    """
    sentence = F.explode(F.split(F.lower("text"), r"(?<=[.!?])\s+")).alias("sentence")
    owners = sample.select("id", "toxic", sentence).groupBy("sentence").agg(F.min(F.struct("toxic", "id")).alias("of"))
    return owners.select("of.id", "of.toxic", "sentence")


def _first_phrases(sentences: DataFrame, weight: float) -> dict[str, float]:
    """Two phrases of every document: that with the largest toxic share, and any other one."""
    words = F.regexp_extract_all("sentence", F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(_GAP), b))
    phrases = F.flatten(F.collect_list(F.concat("words", F.array_compact(pairs))))
    documents = sentences.withColumn("words", words).groupBy("id", "toxic").agg(F.array_distinct(phrases).alias("phrases"))
    seen = documents.select("id", "toxic", F.explode("phrases").alias("phrase"))
    shares = seen.groupBy("phrase").agg(_share(F.sum("toxic"), F.count("*"), weight).alias("share"))
    both = F.struct("share", "phrase")
    chosen = F.max(both).alias("telling"), F.min_by(both, F.struct(F.xxhash64("phrase"), "phrase")).alias("other")
    rows = seen.select("id", "phrase").join(shares, "phrase").groupBy("id").agg(*chosen).collect()  # no more than the sample
    return {found.phrase: found.share for row in rows for found in (row.telling, row.other)}


def _judged(sample: DataFrame, model: Model) -> list[Row]:
    """Score and strongest phrase of every document of the bounded sample, with its label."""
    labelled = sample.select(F.struct("id", "toxic").alias("id"), "text")
    schema = "id struct<id: long, toxic: int>, strongest double, phrase string"
    return labelled.mapInArrow(_strongest(model, True), schema).select("id.toxic", "strongest", "phrase").collect()


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn from the labelled documents (columns ``<id_col>`` and ``toxic`` of ``labels``).

    At most ``TRAINING_DOCUMENTS`` of either class are used, chosen by a hash of the
    id. With documents of one class only, every text gets that class.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    known = labels.where("toxic IS NOT NULL").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return Model(np.zeros((_SYMBOLS,) * 3, np.float32), 0.0, 0.0, 10.0 if counts.get(1) else -10.0)
    # Clean documents that each drawn one stands for, next to the toxic ones.
    stands_for = {side: max(1.0, counts[side] / TRAINING_DOCUMENTS) for side in (0, 1)}
    weight = max(1.0, stands_for[0] / stands_for[1])
    order = F.xxhash64("id")
    picked = known.where("toxic = 1").orderBy(order, "id").limit(TRAINING_DOCUMENTS).unionByName(
        known.where("toxic = 0").orderBy(order, "id").limit(TRAINING_DOCUMENTS)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = scratch.save(texts.join(F.broadcast(picked), "id").dropDuplicates(["id"]))
    # A quarter of the sample only sets the probabilities; its phrases are never learned.
    for_curve = F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(4)) == 0
    sentences = scratch.save(_sentences(sample.where(~for_curve)))
    phrases = _first_phrases(sentences, weight)
    # Phrases end with a sentence, so its place in a document does not matter.
    joined = F.array_join(F.collect_list("sentence"), " . ").alias("text")
    learned = scratch.save(sentences.groupBy("id", "toxic").agg(joined))
    for _ in range(ROUNDS):
        rows = _judged(learned, fit_machine(phrases or {_GAP: 0.0}))
        bad, every = Counter(r.phrase for r in rows if r.toxic), Counter(r.phrase for r in rows if r.phrase)
        phrases = {phrase: _share(bad[phrase], count, weight) for phrase, count in every.items()} | phrases
    model = fit_machine(phrases or {_GAP: 0.0})
    rows = _judged(sample.where(for_curve), model)
    if not rows:  # the machine's own scores stand for the odds
        return model
    scores, toxic = np.array([r.strongest for r in rows]), np.array([r.toxic == 1 for r in rows])
    return _calibrated(model, scores, toxic, counts[1] / (counts[0] + counts[1]))


def score_toxicity(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that a document is toxic, from its strongest phrase.

    Returns one row per input row: ``<id_col>`` and ``score``. Null and empty texts
    have no phrase and get the score of the model's bias. Ids may be null or repeat.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([texts.schema["id"], T.StructField("strongest", T.DoubleType())])
    chance = 1 / (1 + F.exp(-(F.col("strongest") * model.slope + model.offset)))
    return texts.mapInArrow(_strongest(model, False), schema).select(F.col("id").alias(id_col), chance.alias("score"))
