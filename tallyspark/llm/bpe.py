"""Byte-level BPE encoding and decoding with numpy matrices.

A text is cut by the split pattern and every distinct piece is encoded once per
slice. Pieces of similar length form a matrix of token ids padded to a common
width. Each round looks up all neighbouring pairs in a hash table, merges the
leftmost pair of the lowest rank in every row and closes the gap; rows without a
pair left are done.
"""

from __future__ import annotations

import base64
import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.wordhash import text_slices

#: Contractions, words, numbers and signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)
_NO_RANK = np.int32(2**31 - 1)
#: Pieces beyond this many bytes merge one by one from a heap: a matrix row would take a round for each merge.
MATRIX_WIDTH = 512
#: Characters that are split into pieces at a time.
BLOCK_CHARS = 1 << 20
_CUT = regex.compile(r"(?<=\S)(?=\s)")


class Encoder:
    """Encodes and decodes with a table of ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.bits = (4 * len(pairs)).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NO_RANK, np.int32)
        self.probes = 0
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        while len(keys):  # each step places the keys whose slot is free; the others try the next one
            slot = self._slot(keys, self.probes)
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, self.probes = keys[~placed], values[~placed], self.probes + 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        scrambled = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((scrambled >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, or the largest number where they do not merge."""
        keys = left.astype(np.int64) << 32 | np.maximum(right, 0)
        ranks = np.full(keys.shape, _NO_RANK, np.int32)
        open_keys = np.flatnonzero(right.ravel() >= 0)
        flat, out = keys.ravel(), ranks.ravel()
        for probe in range(self.probes):
            slot = self._slot(flat[open_keys], probe)
            held = self.keys[slot]
            hit = held == flat[open_keys]
            out[open_keys[hit]] = self.values[slot[hit]]
            open_keys = open_keys[~hit & (held != -1)]
            if not len(open_keys):
                break
        return out.reshape(keys.shape)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        result: list[np.ndarray] = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                result[i] = np.array([whole], np.uint32)
            elif len(piece) > MATRIX_WIDTH:
                result[i] = self._encode_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for quarter, rows in buckets.items():
            step = max(1, (1 << 18) // (4 * quarter))
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part], 4 * quarter), strict=True):
                    result[i] = ids
        return result

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.first[data], np.int32(-1))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        done: list[np.ndarray] = [None] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            over = best == _NO_RANK
            for r, tokens, n in zip(row[over], ids[over], lengths[row[over]], strict=True):
                done[r] = tokens[:n].astype(np.uint32)
            ids, ranks, row, at, best = ids[~over], ranks[~over], row[~over], at[~over], best[~over]
            if not len(row):
                break
            every = np.arange(len(row))
            ids[every, at] = best
            source = np.arange(ids.shape[1] - 1) + (np.arange(ids.shape[1] - 1) > at[:, None])
            ids = np.take_along_axis(ids, source, 1)
            ranks = np.take_along_axis(ranks, source[:, : ranks.shape[1] - 1], 1) if ranks.shape[1] > 1 else ranks[:, :0]
            lengths[row] -= 1
            if not ranks.shape[1]:
                for r, tokens in zip(row, ids, strict=True):
                    done[r] = tokens[: lengths[r]].astype(np.uint32)
                break
            # Only the pairs on either side of the merged token are new.
            right = np.minimum(at, ranks.shape[1] - 1)
            ranks[every, right] = self.pair_ranks(ids[every, right], ids[every, right + 1])
            left = np.maximum(at - 1, 0)
            ranks[every, left] = self.pair_ranks(ids[every, left], ids[every, left + 1])
        return done

    def _encode_long(self, piece: bytes) -> np.ndarray:
        ids = self.first[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i) for i in range(len(ids) - 1) if (r := self.pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or self.pairs.get(ids[i] << 32 | ids[j]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids):
                    new = self.pairs.get(ids[left] << 32 | ids[right])
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return np.array([x for x in ids if x >= 0], np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        known: dict[str, int] = {}
        numbers = [[known.setdefault(p, len(known)) for p in pieces(text)] for text in texts]
        encoded = self.encode_pieces([p.encode() for p in known])
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.concatenate(encoded) if encoded else np.empty(0, np.uint32)
        starts = np.cumsum(lengths) - lengths
        result = []
        for row in numbers:
            used = np.array(row, np.int64)
            n = lengths[used]
            ends = np.cumsum(n)
            result.append(flat[np.arange(n.sum()) + np.repeat(starts[used] - ends + n, n)])
        return result

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def pieces(text: str) -> Iterator[str]:
    """The pieces of the split pattern; long texts are cut before white space, where a piece always ends."""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        cut = _CUT.search(text, start + BLOCK_CHARS)
        if cut is None:
            break
        yield from _SPLIT.findall(text[start : cut.start()])
        start = cut.start()
    yield from _SPLIT.findall(text[start:] if start else text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a local file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


_ENCODERS: dict[str, Encoder] = {}


def _shared_encoder(name: str, ranks: Broadcast) -> Encoder:
    """One encoder for each worker process, built on first use."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(ranks.value)
    return _ENCODERS[name]


def encode_documents(
    documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers in one binary value.

    Returns one row per input row: ``<id_col>`` and ``token_ids``; with ``decode``
    also ``decoded``, the bytes that the ids stand for. Null and empty texts have no
    tokens. Ids may be null or repeat; other columns are ignored.
    """
    name, shared = uuid.uuid4().hex, documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared_encoder(name, shared)
        for part in text_slices(batches):
            ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
            columns = [part.column("id"), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
            if decode:
                columns.append(pa.array([encoder.decode(x) for x in ids], pa.binary()))
            yield pa.record_batch(columns, names=["id", "token_ids", "decoded"][: len(columns)])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, token_ids binary" + ", decoded binary" * decode
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
