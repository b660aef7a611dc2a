"""Vectorised hashes of words and word shingles, whole texts at a time.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return; A-Z count as
lower case.  A word's hash is a polynomial over its bytes modulo 2**64, finished by a bit mixer.  Texts are hashed in
slices cut at white space, so the scratch memory does not grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_RNG = np.random.default_rng(20240607)
_BYTES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACES = _RNG.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SLICE = 1 << 18  # bytes hashed at a time: the scratch arrays stay in the processor's cache


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class WordHasher:
    """Hashes the words of texts; keeps the powers it needs between calls."""

    def __init__(self) -> None:
        self._up, self._down = _powers(1 << 12)

    def words(self, text: str | None) -> np.ndarray:
        """One uint64 per word of ``text``, in order; empty for null or blank text."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if len(data) <= SLICE:
            return self._slice(data)
        parts, start = [], 0
        while start < len(data):
            stop = min(start + SLICE, len(data))
            while stop < len(data) and not _SPACE[data[stop]]:  # a cut falls on white space
                ahead = np.flatnonzero(_SPACE[data[stop : stop + SLICE]])
                stop = stop + int(ahead[0]) if len(ahead) else min(stop + SLICE, len(data))
            parts.append(self._slice(data[start:stop]))
            start = stop
        return np.concatenate(parts)

    def many(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word hashes of short texts together: ``(words, ends)`` per group of texts, in order; a long text comes alone."""
        group, size = [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            if group and size + len(data) > SLICE:
                yield self._group(group)
                group, size = [], 0
            if len(data) > SLICE:
                words = self.words(text)
                yield words, np.array([len(words)])
            else:
                group.append(data)
                size += len(data) + 1
        if group:
            yield self._group(group)

    def _group(self, group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, starts = self._hashed(np.frombuffer(b"\n".join(group), dtype=np.uint8))
        ends = np.cumsum([len(data) + 1 for data in group])
        return words, np.searchsorted(starts, ends)

    def _slice(self, data: np.ndarray) -> np.ndarray:
        return self._hashed(data)[0]

    def _hashed(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes and first bytes of the words in ``data``."""
        n = len(data)
        if n > len(self._up):
            self._up, self._down = _powers(1 << (n - 1).bit_length())
        space = np.ones(n + 2, dtype=bool)
        np.take(_SPACE, data, out=space[1:-1])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, dtype=np.uint64), starts
        values = _BYTES[data]
        values *= self._up[:n]
        return mixed(np.add.reduceat(values, starts) * self._down[starts] + (ends - starts).astype(np.uint64)), starts


def _combined(words: np.ndarray, width: int) -> np.ndarray:
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += words[i : n + i] * (_PLACES[i % 8] * np.uint64(2 * (i // 8) + 1))
    return mixed(total)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    total = np.sort(_combined(words, min(len(words), width)))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def shingle_sets(hasher: WordHasher, texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """``shingles`` of every text, in order."""
    for words, ends in hasher.many(texts):
        total = _combined(words, width) if len(words) >= width else words
        start = 0
        for end in ends.tolist():
            if end - start < width:
                yield shingles(words[start:end], width)
            else:
                own = total[start : end - width + 1]
                own.sort()
                new = np.empty(len(own), dtype=bool)
                new[0] = True
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own if new.all() else own[new]
            start = end


def byte_pieces(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in pieces of bounded size: ``(bytes, starts, positions)``.

    ``starts`` are the first bytes of the texts in the piece and ``positions`` their places in ``texts``.  Every text
    ends with a line feed.  A long text spans several pieces.
    """
    held, starts, where, size = [], [], [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass") + b"\n"
        for at in range(0, len(data), SLICE):
            part = data[at : at + SLICE]
            if held and size + len(part) > SLICE:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(starts), np.array(where)
                held, starts, where, size = [], [], [], 0
            held.append(part)
            starts.append(size)
            where.append(i)
            size += len(part)
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(starts), np.array(where)
