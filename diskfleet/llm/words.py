"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. Texts are hashed together in slices of about a quarter of a
megabyte, and longer texts in pieces of that size, so memory stays bounded however
many texts a task holds and however long they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = (1 << 64) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(sign: int, size: int) -> np.ndarray:
    """Powers 0 to size of the hash base (or of its inverse), modulo 2**64."""
    table = _powers[sign]
    if len(table) <= size:
        base = _BASE if sign > 0 else pow(_BASE, -1, 1 << 64)
        while len(table) <= size:
            step = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * step])
        _powers[sign] = table
    return table


class Words(NamedTuple):
    """Words of consecutive texts; text i holds words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    last_bytes: np.ndarray


class _Piece(NamedTuple):
    """Some consecutive words: where each starts and ends among all bytes, and what its hash is made of."""

    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return _mix((self.sums[ends - 1] - self.sums[self.starts - 1]) * self.inverse)


def _pieces(data: np.ndarray) -> Iterator[tuple[int, _Piece]]:
    """Words of bytes that begin and end with a space, in pieces cut at spaces, each with its place."""
    at = 0
    while at < len(data) - 1:
        end = min(at + SLICE_BYTES, len(data) - 1)
        while not _IS_SPACE[data[end]]:  # look back for a space, then ahead
            spaces = np.flatnonzero(_IS_SPACE[data[at + 1:end]])
            if len(spaces):
                end = at + 1 + int(spaces[-1])
            else:
                end = min(end + SLICE_BYTES, len(data) - 1)
        own = data[at:end + 1]
        inside = ~_IS_SPACE[own]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = _BYTES[own]
        sums *= _power_table(1, len(own))[:len(own)]
        np.cumsum(sums, out=sums)
        yield at, _Piece(starts, ends, sums, _power_table(-1, len(own))[starts])
        at = end


def _joined(texts: Sequence[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """All bytes with spaces around every text, and where each text begins."""
    joined = b" " + b" ".join(texts) + b" "
    begins = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    return np.frombuffer(joined.lower() if lower else joined, np.uint8), begins


def hash_words(texts: Sequence[bytes], lower: bool = True) -> Words:
    """Hash the words of some texts, by default with A-Z lower-cased.

    ``last_bytes`` holds each word's last two bytes, lower-cased alike.
    """
    data, begins = _joined(texts, lower)
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, piece in _pieces(data):
        starts.append(piece.starts + at)
        ends.append(piece.ends + at)
        hashes.append(piece.hashes())
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    last = data[ends - 1] + np.where(ends - starts > 1, data[ends - 2], 0) * np.int64(256)
    return Words(np.concatenate(hashes), np.searchsorted(starts, begins), last)


def hash_beginnings(texts: Sequence[bytes], lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (length, word) of the first bytes of every word, A-Z lower-cased, and where each text's words begin.

    A word that is no longer than a length counts whole.
    """
    data, begins = _joined(texts, True)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros((len(lengths), 0), np.uint64)]
    for at, piece in _pieces(data):
        starts.append(piece.starts + at)
        hashes.append(np.stack([piece.hashes(length) for length in lengths]))
    return np.concatenate(hashes, axis=1), np.searchsorted(np.concatenate(starts), begins)


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut texts into UTF-8 slices of about ``SLICE_BYTES``, each with its first index."""
    at, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b"")
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield at, held
            at, held, size = i + 1, [], 0
    if held:
        yield at, held


def shingle_sets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct five-word shingles: sorted hashes, and where each text's begin.

    A text with one to four words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = hash_words(texts)
    counts = np.diff(words.first)
    owners = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owners)) - words.first[owners]
    values = np.zeros(len(owners), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        inside = place + k < counts[owners]
        values = _mix(values * np.uint64(_BASE) + np.where(inside, padded[k:k + len(owners)], np.uint64(k + 1)))
    kept = place <= np.maximum(counts[owners] - SHINGLE_WORDS, 0)
    values, owners = values[kept], owners[kept]
    order = np.argsort(values)
    order = order[np.argsort(owners[order], kind="stable")]
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[new], owners[new]
    return values, np.searchsorted(owners, np.arange(len(texts) + 1))
