"""Word shingles and MinHash signatures of whole texts, computed with numpy on Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed together until they add up to this many bytes. The working
#: arrays take about 60 times as much.
CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]  # letter case doesn't count
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ORDER = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Digits, letters and every byte of a character beyond ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets) of runs of texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word and the byte behind it."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = ~inside
    ends[0] = False
    ends[1:] &= inside[:-1]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    joined = borders[inside[borders] & inside[borders - 1]]  # the next text goes on where a word ends
    starts[joined] = ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE_WORDS`` words."""
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    return mixed(sum((words[i : i + n] * _ORDER[i] for i in range(SHINGLE_WORDS)), np.zeros(n, np.uint64)))


def word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hashes, shingle hashes) of every text, in order."""
    for _, data, offsets in _chunks(texts):
        starts, ends = word_places(data, offsets)
        words, firsts = word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
        shingles = shingle_hashes(words)
        for start, end in zip(firsts, firsts[1:]):
            yield words[start:end], shingles[start : max(end - SHINGLE_WORDS + 1, start)]


class PlacedText(NamedTuple):
    """A text's shingle hashes, the first byte of every word and the one behind it, the
    numbers of words before each line (and last that of all words), and the ends of the
    lines in bytes."""

    shingles: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray
    line_ends: np.ndarray


def placed_texts(texts: pa.Array) -> Iterator[PlacedText]:
    """Every text, in order, with the places of its words and lines."""
    for _, data, offsets in _chunks(texts):
        starts, ends = word_places(data, offsets)
        shingles, firsts = shingle_hashes(word_hashes(data, starts, ends)), np.searchsorted(starts, offsets)
        lines = np.flatnonzero(data == ord("\n"))
        breaks, of_text = np.unique(np.searchsorted(starts, lines)), np.searchsorted(lines, offsets)
        for i, (start, end) in enumerate(zip(firsts, firsts[1:])):
            inside = breaks[np.searchsorted(breaks, start, "right") : np.searchsorted(breaks, end)]
            yield PlacedText(
                shingles[start : max(end - SHINGLE_WORDS + 1, start)], starts[start:end] - offsets[i], ends[start:end] - offsets[i],
                np.concatenate([[start], inside, [end]]) - start, np.append(lines[of_text[i] : of_text[i + 1]], offsets[i + 1]) - offsets[i],
            )


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the number of each word's text."""
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, data, offsets in _chunks(texts):
        starts, ends = word_places(data, offsets)
        hashes.append(word_hashes(data, starts, ends))
        owners.append(first + np.searchsorted(offsets, starts, "right") - 1)
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text. A text of fewer words is one
    shingle; a text without words has none."""
    for words, shingles in word_runs(texts):
        if 0 < len(words) < SHINGLE_WORDS:
            yield mixed((words * _ORDER[: len(words)]).sum(keepdims=True))
        else:
            ordered = np.sort(shingles)  # several times faster than np.unique on random values
            yield ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]


class MinHash:
    """``size`` independent minima of a set of 64-bit hashes, taken over their upper halves."""

    def __init__(self, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 1 << 31, (size, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, (size, 1), dtype=np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        upper = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(upper), 1024):
            part = upper[at : at + 1024] * self.factors
            part += self.shifts
            np.minimum(least, part.min(axis=1), out=least)
        return least.view(np.int32)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` values of each signature."""
    parts = signatures.view(np.uint32).astype(np.uint64).reshape(len(signatures), -1, rows)
    weights = _rng_weights(rows)
    return mixed((parts * weights).sum(axis=2) + np.arange(parts.shape[1], dtype=np.uint64)[None, :] * _BASE).view(np.int64)


def _rng_weights(rows: int) -> np.ndarray:
    return np.random.default_rng(rows).integers(1, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
