"""Words of many texts at once: 64-bit hashes of white-space separated words in NumPy arrays.

Words are the runs of bytes other than ASCII white space, with A-Z in lower
case.  Texts come as Arrow string arrays and are read in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_POWERS = 4096


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, base, np.uint64))


_WEIGHTS = _powers(0x9E3779B97F4A7C15, _POWERS)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@dataclass
class Words:
    """Words of a block of texts: their hashes and places in ``data``, and how many words precede each text's end."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    upto: np.ndarray
    data: np.ndarray

    @property
    def first(self) -> np.ndarray:
        return np.concatenate([[0], self.upto[:-1]]).astype(np.int64)


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Whole texts in groups of about ``most`` bytes, each with the index of its first text."""
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def split(texts: pa.Array) -> Words:
    """The words of an array of texts without nulls."""
    offsets = _offsets(texts)
    low, high = int(offsets[0]), int(offsets[-1])
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high]]
    ends_of_text = offsets[1:] - low
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts), np.int64), data)
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[len(data)] = True
    edge[ends_of_text] = True
    starts = ~blank & edge[:-1]
    starts[1:] |= ~blank[1:] & blank[:-1]
    ends = ~blank & edge[1:]
    ends[:-1] |= ~blank[:-1] & blank[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        value = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[place % _POWERS]
        value[blank[starts[0]:]] = 0
        hashes = mix(np.add.reduceat(value, starts - starts[0]))
    return Words(hashes, starts, ends, np.searchsorted(starts, ends_of_text), data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring words, and the text each belongs to.

    A text with fewer words has one shingle of all its words; an empty text
    has one too.
    """
    counts = np.diff(np.concatenate([[0], words.upto]))
    many = np.maximum(counts - size + 1, 1)
    owner = np.repeat(np.arange(len(counts)), many)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + words.first[owner]
    end = words.upto[owner]
    known = np.append(words.hashes, np.uint64(0))
    value = np.zeros(len(owner), np.uint64)
    for weight in _powers(0xD6E8FEB86659FD93, size):
        value += np.where(at < end, known[np.minimum(at, len(known) - 1)], np.uint64(0)) * weight
        at = at + 1
    return mix(value), owner


def sequence_hash(words: Words, seed: int) -> np.ndarray:
    """One hash per text of its whole sequence of words."""
    if not len(words.hashes):
        return np.zeros(len(words.upto), np.uint64)
    counts = np.diff(np.concatenate([[0], words.upto]))
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner), dtype=np.uint64) - np.repeat(words.first, counts).astype(np.uint64)
    value = mix(words.hashes + mix(place + np.uint64(seed)))
    total = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    total[some] = np.add.reduceat(value, words.first[some])
    return mix(total + counts.astype(np.uint64))
