"""Words of whole text batches, split and hashed on their bytes with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return; letters A to Z count as a to z. Hashing works on one slice of
a batch at a time, so memory follows ``SLICE_BYTES`` or the longest single
text, whichever is larger.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once.
SLICE_BYTES = 1 << 19

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), UNBASE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes and text offsets, about ``most`` bytes at a time; null is empty."""
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = GAP
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the position of its first word (one more at the end).

    ``gap`` marks the bytes that part words.
    """
    inside = ~gap[data]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    new = np.zeros(len(data) + 1, bool)
    new[0] = new[-1] = True
    new[firsts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | new[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, from one running sum over all of them."""
    run = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(codes)), out=run[1:])
    return mix((run[ends] - run[starts]) * powers(UNBASE, len(codes) + 1)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A to Z lower-cased, and for each text the position of its first word."""
    starts, ends, at = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), at


#: Kinds of characters.
SPACE, LETTER, NUMBER, OTHER = range(4)


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(len(kinds)):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else NUMBER
        elif chr(code).isspace() and not 0x1C <= code <= 0x1F:
            kinds[code] = SPACE
    return kinds


def string_slices(column: pa.Array, most: int = SLICE_BYTES // 2) -> Iterator[list[str]]:
    """The column's texts, about ``most`` characters at a time; null is empty."""
    texts, size = [], 0
    for text in column:
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= most:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, a line end after each, and where each text begins (one more at the end)."""
    codes = np.frombuffer("".join(text + "\n" for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])


def kind_spans(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters, run of other characters and single digit."""
    begins = kinds != SPACE
    begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    return spans_from(begins, kinds)


def spans_from(begins: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the spans that begin where marked and end at the next one or at white space."""
    ends = kinds != SPACE
    ends[:-1] &= begins[1:] | (kinds[1:] == SPACE)
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def gather(pool: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``pool`` that begin at ``at`` and have the given sizes, one after another."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return pool[:0]
    return pool[np.repeat(at - (ends - sizes), sizes) + np.arange(ends[-1])]
