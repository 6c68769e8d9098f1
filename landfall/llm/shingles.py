"""Word shingles of whole texts as 64-bit hashes, for Arrow columns of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_PLACE = mix(np.arange(1001, 1101, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[str, np.ndarray] = {}


def word_hashes(data: np.ndarray, starts: np.ndarray, in_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts that follow one another in ``data``, and the first word of each text.

    ``in_word`` tells for each byte whether it belongs to a word.
    """
    n = len(data)
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES)
        _POWERS["up"] = _powers(_BASE, size)
        _POWERS["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    word = in_word[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = starts[(starts > 0) & (starts < n)]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    sums = _BYTE[data]
    sums *= _POWERS["up"][:n]
    own = sums[begin]
    np.cumsum(sums, out=sums)
    words = (sums[end] - sums[begin] + own) * _POWERS["down"][begin]
    return mix(words + (end - begin).astype(np.uint64)), np.searchsorted(begin, starts)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words, A-Z taken as a-z.

    A text with fewer words has one shingle, its whole sequence; null and blank texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        part = data[offsets[at] : offsets[to]]
        if len(part):
            hashes, firsts = word_hashes(part, offsets[at : to + 1] - offsets[at])
        else:
            hashes, firsts = np.zeros(0, np.uint64), np.zeros(to - at + 1, np.int64)
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= words:
                own = np.sort(runs[a : b - words + 1])
                keep = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif b > a:
                yield mix((hashes[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)
        at = to
