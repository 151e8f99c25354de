"""Document quality by attention over passages.

A document is a bag of passages of up to 32 words. Each passage is encoded from
its words, its mix of characters and its repetitions; a gated attention network, learned
from document labels alone, says how much each passage counts; and the weighted
passage representation gives the score. A long good text with a bad part is thus
judged by the part that matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.wordhash import text_slices, word_hashes

PASSAGE_WORDS = 32
#: Labelled documents used for training, at most; all their passages are.
TRAINING_DOCUMENTS = 6000
HIDDEN, STEPS, RATE = 24, 500, 0.01

#: Kinds of bytes: other letters, a-z, A-Z, digits, blanks, line ends, sentence marks, and other signs in four groups.
_KINDS = 11
_KIND = np.zeros(256, np.int64)
_KIND[:128] = 7 + np.arange(128) % 4
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[[0x20, 0x09]] = 4
_KIND[[0x0A, 0x0B, 0x0C, 0x0D]] = 5
_KIND[[ord("."), ord(",")]] = 6
FEATURES = _KINDS**2 + 3
#: Words are told apart by a hash of so many values; one more value stands for no word.
WORD_KINDS = 256
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All passages, and where each text's passages begin.

    A passage is a row of ``FEATURES`` numbers and ``PASSAGE_WORDS`` kinds of words. The numbers are the frequencies of pairs of neighbouring kinds of characters, the shares
    of distinct words and of words equal to the one before, and the mean word length.
    A text without words is one passage of zeros.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    bags = np.maximum(1, -(-counts // PASSAGE_WORDS))
    begins = np.concatenate([[0], np.cumsum(bags)])
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - at[owner]
    bag, slot = begins[owner] + place // PASSAGE_WORDS, place % PASSAGE_WORDS
    result = np.zeros((begins[-1], FEATURES + PASSAGE_WORDS), np.float32)
    result[:, FEATURES:] = WORD_KINDS
    if len(words):
        table = np.zeros((begins[-1], PASSAGE_WORDS), np.uint64)
        table[bag, slot] = words
        result[bag, FEATURES + slot] = words % np.uint64(WORD_KINDS)
        size = np.maximum(np.bincount(bag, minlength=len(table)), 1)
        repeated = ((table[:, 1:] == table[:, :-1]) & (table[:, 1:] != 0)).sum(axis=1)
        table.sort(axis=1)
        distinct = ((table[:, 1:] != table[:, :-1]).sum(axis=1) + (table[:, 0] != 0)) / size
        data = np.frombuffer(b"\n".join([b"", *(t.encode() for t in texts.fill_null("").to_pylist()), b""]), np.uint8)
        blank = _BLANK[data]
        first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        passage = np.repeat(np.concatenate([[0], bag]), np.diff(np.concatenate([[0], first, [len(data)]])))
        pair = _KIND[data[:-1]] * _KINDS + _KIND[data[1:]]
        found = np.bincount(passage[1:] * _KINDS**2 + pair, minlength=len(result) * _KINDS**2)
        pairs = found.reshape(len(result), -1).astype(np.float32)
        length = np.maximum(pairs.sum(axis=1), 1)
        result[:, : _KINDS**2] = np.sqrt(pairs / length[:, None])
        result[:, _KINDS**2 : FEATURES] = np.stack([distinct, repeated / size, np.minimum(length / size / 20, 3)], axis=1)
    return result, begins


def _inputs(rows: np.ndarray) -> np.ndarray:
    """The numbers of each passage, and the share of every kind of word in it."""
    kinds = rows[:, FEATURES:].astype(np.int64) + np.arange(len(rows))[:, None] * (WORD_KINDS + 1)
    counts = np.bincount(kinds.ravel(), minlength=len(rows) * (WORD_KINDS + 1)).reshape(len(rows), -1)[:, :WORD_KINDS]
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.hstack([rows[:, :FEATURES], shares]).astype(np.float32)


def _forward(model: dict[str, np.ndarray], x: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
    starts, sizes = begins[:-1], np.diff(begins)
    hidden = np.tanh(x @ model["encode"] + model["encode_bias"])
    signal, gate = np.tanh(hidden @ model["signal"]), 1 / (1 + np.exp(-hidden @ model["gate"]))
    weight = (signal * gate) @ model["attend"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    bag = np.add.reduceat(hidden * weight[:, None], starts)
    chance = 1 / (1 + np.exp(-np.clip(bag @ model["score"] + model["score_bias"], -30, 30)))
    return {"hidden": hidden, "signal": signal, "gate": gate, "weight": weight, "bag": bag, "chance": chance}


def _gradients(model: dict[str, np.ndarray], x: np.ndarray, begins: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    f, sizes = _forward(model, x, begins), np.diff(begins)
    error = (f["chance"] - y) / len(y)
    to_bag = np.repeat(error[:, None] * model["score"], sizes, axis=0)
    gain = (f["hidden"] * to_bag).sum(axis=1)
    mean = np.repeat(np.add.reduceat(gain * f["weight"], begins[:-1]), sizes)
    to_weight = f["weight"] * (gain - mean)
    gated = to_weight[:, None] * model["attend"]
    to_signal = gated * f["gate"] * (1 - f["signal"] ** 2)
    to_gate = gated * f["signal"] * f["gate"] * (1 - f["gate"])
    to_hidden = f["weight"][:, None] * to_bag + to_signal @ model["signal"].T + to_gate @ model["gate"].T
    to_hidden *= 1 - f["hidden"] ** 2
    return {
        "encode": x.T @ to_hidden,
        "encode_bias": to_hidden.sum(axis=0),
        "signal": f["hidden"].T @ to_signal,
        "gate": f["hidden"].T @ to_gate,
        "attend": (f["signal"] * f["gate"]).T @ to_weight,
        "score": f["bag"].T @ error,
        "score_bias": error.sum(keepdims=True),
    }


def fit(x: np.ndarray, begins: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Train on passages ``x`` of documents with labels ``y``."""
    random = np.random.default_rng(7)
    shapes = {
        "encode": (FEATURES + WORD_KINDS, HIDDEN), "encode_bias": (HIDDEN,), "signal": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
        "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,),
    }
    model = {k: random.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, STEPS + 1):
        picked = np.sort(random.choice(len(y), min(len(y), 512), replace=False))
        rows = np.concatenate([np.arange(begins[i], begins[i + 1]) for i in picked])
        part = np.concatenate([[0], np.cumsum(np.diff(begins)[picked])])
        for name, slope in _gradients(model, _inputs(x[rows]), part, y[picked]).items():
            slope = slope + 1e-5 * model[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.999 * second[name] + 0.001 * slope**2
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            model[name] = (model[name] - RATE * min(1, 2 - 2 * step / STEPS) * move).astype(np.float32)
    return model


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        x, begins = passages(part.column("text"))
        kept = [x[a:b].astype(np.float16).tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
        yield pa.record_batch([part.column("label"), pa.array(kept, pa.binary())], names=["label", "passages"])


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, np.ndarray]:
    """Learn from labelled documents (columns ``<id_col>`` and ``quality``, 1 for good, of ``labels``).

    At most ``TRAINING_DOCUMENTS`` are used, chosen by a hash of the id. Without any
    labels every document is as likely good as bad.
    """
    known = labels.where("quality IS NOT NULL").select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    rows = texts.select("label", "text").mapInArrow(_training_rows, "label int, passages binary").toArrow()
    if not len(rows):
        return {}
    bags = [np.frombuffer(b.as_buffer(), np.float16).reshape(-1, FEATURES + PASSAGE_WORDS) for b in rows.column("passages")]
    begins = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit(np.concatenate(bags), begins, rows.column("label").to_numpy().astype(np.float32))


def score_quality(
    documents: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Probability that a document is good.

    Returns one row per input row: ``<id_col>`` and ``score``. Null, empty and blank
    texts are one passage without words. Ids may be null or repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            if model:
                rows, begins = passages(part.column("text"))
                chance = _forward(model, _inputs(rows), begins)["chance"].astype(float)
            else:
                chance = np.full(len(part), 0.5)
            yield pa.record_batch([part.column("id"), pa.array(chance)], names=["id", "score"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([texts.schema["id"], T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
