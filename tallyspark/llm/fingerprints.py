"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text is a sum of its characters times the powers of
a base, modulo a prime. The difference of two prefixes gives the hash of the span
between them, so any two spans are compared in constant time and the longest
common extension of two positions is found by binary search.

A fingerprint keeps the hash of the whole text, those of up to 64 prefixes and 64
suffixes at even distances, and up to 256 of the short spans that cover the whole text.
Spans end where the characters around say so, so an edit changes only the spans it
touches, and those with the smallest hashes are kept, so two texts keep the same ones:
fingerprints show how much the texts share, wherever and however many the edits are.
A fingerprint takes at most 6.5 KB, whatever the length of its text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.wordhash import text_slices

PRIME = 2**31 - 1
BASES = (100_000_393, 862_347_617)
MARKS = 64
#: A span ends before one in so many positions, as the hash of the next few characters has it.
SPAN, WINDOW = 16, 4
LONGEST_SPAN = 255
KEPT_SPANS = 256
_BLOCK = 1 << 16
_INVERSES = tuple(pow(base, -1, PRIME) for base in BASES)


def _first_powers(base: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < _BLOCK:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


_POWERS = tuple(map(_first_powers, BASES))
_INVERSE_POWERS = _first_powers(_INVERSES[0])


class PrefixHash:
    """Hashes of all prefixes of a text, 8 bytes for each character."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums  # a row for each base, a column for each prefix length

    @classmethod
    def of(cls, text: str) -> PrefixHash:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sums = np.zeros((2, len(codes) + 1), np.uint32)
        for row, base in enumerate(BASES):
            total = np.uint64(0)
            for start in range(0, len(codes), _BLOCK):
                part = codes[start : start + _BLOCK].astype(np.uint64) + np.uint64(1)
                terms = part * _POWERS[row][: len(part)] % np.uint64(PRIME)
                if start:
                    terms = terms * np.uint64(pow(base, start, PRIME)) % np.uint64(PRIME)
                found = (np.cumsum(terms) + total) % np.uint64(PRIME)
                sums[row, start + 1 : start + 1 + len(part)] = found
                total = found[-1]
        return cls(sums)

    def __len__(self) -> int:
        return self.sums.shape[1] - 1

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Hash of the characters from ``start`` to ``end``, wherever they stand."""
        return tuple(
            (int(sums[end]) - int(sums[start])) * pow(inverse, start, PRIME) % PRIME
            for sums, inverse in zip(self.sums, _INVERSES, strict=True)
        )

    def spliced(self, keep: int, other: PrefixHash, taken: int) -> PrefixHash:
        """Hashes of the first ``keep`` characters followed by the first ``taken`` of the other text."""
        moved = np.empty((2, taken), np.uint32)
        for row, base in enumerate(BASES):
            shift = np.uint64(pow(base, keep, PRIME))
            after = other.sums[row, 1 : taken + 1].astype(np.uint64) * shift + np.uint64(self.sums[row, keep])
            moved[row] = after % np.uint64(PRIME)
        return PrefixHash(np.concatenate([self.sums[:, : keep + 1], moved], axis=1))


def longest(agree: Callable[[int], bool], most: int) -> int:
    """Largest number up to ``most`` that agrees, when all smaller ones do too."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if agree(middle) else (low, middle - 1)
    return low


def common_extension(a: PrefixHash, i: int, b: PrefixHash, j: int) -> int:
    """How many characters agree from position ``i`` of one text and ``j`` of the other."""
    return longest(lambda n: a.span(i, i + n) == b.span(j, j + n), min(len(a) - i, len(b) - j))


def _step(n: int) -> int:
    """Smallest power of two that divides ``n`` characters into at most ``MARKS`` full steps."""
    step = 1
    while n // step > MARKS:
        step *= 2
    return step


def _at_start(sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of spans brought back to the first power, whole blocks of powers first."""
    blocks = np.array([pow(_INVERSES[0], b * _BLOCK, PRIME) for b in range(int(starts.max(initial=0)) // _BLOCK + 1)], np.uint64)
    return sums * blocks[starts // _BLOCK] % np.uint64(PRIME) * _INVERSE_POWERS[starts % _BLOCK] % np.uint64(PRIME)


def _span_bounds(sums: np.ndarray) -> np.ndarray:
    """Where spans begin, and the end of the text. Equal passages are cut at equal places."""
    n, found = len(sums) - 1, [np.zeros(1, np.int64)]
    for start in range(0, n - WINDOW + 1, _BLOCK):
        part = sums[start : start + _BLOCK + WINDOW].astype(np.uint64)
        ahead = part[WINDOW:] + np.uint64(PRIME) - part[:-WINDOW]
        if start:
            ahead = ahead % np.uint64(PRIME) * np.uint64(pow(_INVERSES[0], start, PRIME)) % np.uint64(PRIME)
        ahead = ahead * _INVERSE_POWERS[: len(ahead)] % np.uint64(PRIME)
        found.append(start + np.flatnonzero(ahead % np.uint64(SPAN) == 0))
    bounds = np.concatenate([*found, [n]])
    bounds = bounds[np.diff(bounds, prepend=-1) > 0]
    long = np.flatnonzero(np.diff(bounds) > LONGEST_SPAN)
    if len(long):
        more = [np.arange(bounds[i] + LONGEST_SPAN, bounds[i + 1], LONGEST_SPAN) for i in long]
        bounds = np.sort(np.concatenate([bounds, *more]))
    return bounds


def fingerprint(text: PrefixHash) -> str:
    """Length, whole hash, hashes of prefixes and suffixes at multiples of a power of two, and spans."""
    n = len(text)
    step = _step(n)
    reach = np.arange(step, n + 1, step)
    sums, bounds = text.sums[0], _span_bounds(text.sums[0])
    # Suffixes and spans are differences of two prefixes.
    starts = np.concatenate([n - reach, bounds[:-1]])
    ends = np.concatenate([np.full(len(reach), n), bounds[1:]])
    hashes = _at_start(sums[ends].astype(np.uint64) + np.uint64(PRIME) - sums[starts], starts)
    marks = np.concatenate([sums[reach], hashes[: len(reach)]]).astype("<u4")
    # Distinct spans in the order of their hashes, with their lengths and how often they stand in the text.
    spans, counts = np.unique(hashes[len(reach) :] << np.uint64(8) | np.diff(bounds).astype(np.uint64), return_counts=True)
    spans = np.stack([spans, counts.astype(np.uint64)])[:, :KEPT_SPANS].astype("<u8").tobytes()
    whole = "".join(f"{part:08x}" for part in text.span(0, n))
    return f"{n}.{whole}.{base64.b64encode(marks.tobytes()).decode()}.{base64.b64encode(spans).decode()}"


def _parse(print_: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Length, marks of prefixes and suffixes, and the kept spans over their counts."""
    n, _, marks, spans = print_.split(".")
    ends = np.frombuffer(base64.b64decode(marks), "<u4").reshape(2, -1)
    return int(n), ends, np.frombuffer(base64.b64decode(spans), "<u8").reshape(2, -1).astype(np.int64)


def _shared_spans(left: np.ndarray, right: np.ndarray) -> float:
    """Share of the text in spans that both sides hold, judged by the spans that either would have kept."""
    full = [side[0, -1] for side in (left, right) if side.shape[1] == KEPT_SPANS]
    left, right = (side[:, side[0] <= min(full)] if full else side for side in (left, right))
    _, at, other = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = (left[0, at] & 255) @ np.minimum(left[1, at], right[1, other])
    return float(shared / max(1, *((side[0] & 255) @ side[1] for side in (left, right))))


def likeness(left: str, right: str) -> float:
    """Share of the longer text that the other one has too, from 0 to 1.

    It is the larger of two shares: that of the common start and end, which is exact for
    one edit in texts of up to 64 characters, and that of common spans in any order,
    which loses the rest of the spans that an edit touches. Longer texts than about
    4,000 characters keep a sample of their spans, with a standard error of up to 0.04.
    """
    if left == right:
        return 1.0
    (n, ends, spans), (m, others, other_spans) = _parse(left), _parse(right)
    step, stride = _step(n), _step(m)
    common = max(step, stride)
    ends, others = ends[:, common // step - 1 :: common // step], others[:, common // stride - 1 :: common // stride]
    most = min(ends.shape[1], others.shape[1])
    head, tail = (
        common * longest(lambda k, row=row: k == 0 or ends[row, k - 1] == others[row, k - 1], most) for row in (0, 1)
    )
    longer = max(n, m)
    return min(max((head + tail) / longer, _shared_spans(spans, other_spans)), min(n, m) / longer)


def _print_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edited(text: str, own: PrefixHash, own_print: str, after: str, following: PrefixHash, next_print: str) -> tuple:
        keep = len(text) - len(text) // 3
        taken = min(len(text) // 3, len(after))
        new = text[:keep] + after[:taken]
        prints = own_print, fingerprint(own.spliced(keep, following, taken)), next_print
        digest = hashlib.sha256(new.encode()).hexdigest()
        return len(text), digest, *prints[:2], likeness(*prints[:2]), likeness(prints[0], prints[2])

    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None
    for part in text_slices(batches):
        ids, rows = [], []
        columns = (part.column(c).to_pylist() for c in ("id", "place", "text"))
        for doc, place, text in zip(*columns, strict=True):
            own = PrefixHash.of(text)
            own_print = fingerprint(own)
            if held is not None and held[1] // 2 == place // 2 and held[1] % 2 == 0:
                ids.append(held[0])
                rows.append(edited(*held[2:], text, own, own_print))
            held = doc, place, text, own, own_print
        if rows:
            yield pa.record_batch([pa.array(ids, part.column("id").type), *map(pa.array, zip(*rows))], names=["id", *names])


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The copy's last third is replaced by the first characters of the next document
    in descending order of ids; after the last document comes the first. Returns one
    row per input row: the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts are empty.
    Rows that repeat an id follow each other in the order of their texts' hashes;
    rows without an id come last. A single document is its own next one.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    texts = documents.select(
        F.col(id_col).alias("id"), key.alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    highest, cuts = texts.agg(F.max("key"), F.percentile_approx("key", shares, 10_000)).first()
    # A part begins with one of these ids; that document also ends the part before it.
    first = sorted(set(cuts or []) - {highest}, reverse=True)
    part = F.lit(0)
    for cut in first:
        part = part + (F.col("key") <= cut).cast("int")
    places = F.array(2 * part)
    if first:
        places = F.when(F.col("key").isin(first), F.array(2 * part, 2 * part - 1)).otherwise(places)
    places = F.when(F.col("key") == highest, F.array(F.lit(0), F.lit(2 * len(first) + 1))).otherwise(places)
    dealt = texts.select("id", "key", "text", F.explode(places).alias("place"))
    ordered = dealt.repartitionById(len(first) + 1, F.expr("place div 2").cast("int")).sortWithinPartitions(
        "place", F.desc("key"), F.xxhash64("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, " \
        "fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("id", "place", "text").mapInArrow(_print_rows, schema).withColumnRenamed("id", id_col)
