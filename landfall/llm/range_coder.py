"""Compressed blocks of token ids: a range coder driven by mixed predictions.

A block's ids are cut into lanes that are coded side by side, so that each step
codes one id of every lane with array operations. All lanes share one model: how
often each id came (order 0), which id last followed an id (order 1), and which
followed a pair of ids (order 2). Their predictions are mixed by how often each
order has been right so far. A block starts with an empty model and ends with a
checksum, so any block can be read without the others.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
#: Shares of a mix, and parts into which order 0 divides its own share.
SHARES, PARTS = 1 << 8, 1 << 20
_HEAD = struct.Struct("<4sIIQ")
_MARK = b"TKB1"
_PAIRS = 1 << 19
_U = np.uint64
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 32)


class _Model:
    """Predictions for the next id of every lane, the same while writing and reading.

    A prediction is kept as 4 * id + state; the state rises to 3 while it holds true.
    """

    def __init__(self, ids: int, lanes: int, reading: bool = False):
        self.reading = reading
        self.seen = np.zeros(ids, dtype=np.int64)
        self.recent: list[np.ndarray] = []
        self.after = (np.zeros(ids, dtype=np.int32), np.zeros(_PAIRS, dtype=np.int32))
        self.place = [np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)]
        self.tried = np.tile([2.0, 1.0], (2, 4))  # for each order and state: how often wrong, how often right
        self.step = 0
        self._count()

    def _count(self) -> None:
        """Renew what changes slowly: the shares of order 0 and how far each state is trusted."""
        if self.recent:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=len(self.seen))
            self.recent = []
        self.width = 1 + self.seen * (PARTS - len(self.seen)) // max(1, int(self.seen.sum()))
        self.width[0] += PARTS - self.width.sum()
        self.below = np.cumsum(self.width) - self.width
        if self.reading:
            self.holder = np.repeat(np.arange(len(self.width), dtype=np.int32), self.width)
        chance = self.tried[:, 1::2] / (self.tried[:, ::2] + self.tried[:, 1::2])
        self.two_gets = (chance[1] * (SHARES - 16)).astype(np.int64)
        self.one_gets = ((SHARES - 16 - self.two_gets)[:, None] * chance[0]).astype(np.int64).reshape(-1)

    def predict(self) -> None:
        """Set each lane's likely ids and the shares of the mix that the orders get."""
        self.said = [table[place] for table, place in zip(self.after, self.place)]
        self.state = [x & 3 for x in self.said]
        self.one, self.two = (x >> 2 for x in self.said)
        self.share_two = self.two_gets[self.state[1]]
        self.share_one = self.one_gets[self.state[1] * 4 + self.state[0]]
        self.share_none = SHARES - self.share_one - self.share_two

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of ids in the mix of the three predictions."""
        start = self.share_none * self.below[ids] + (self.share_one * (ids > self.one) + self.share_two * (ids > self.two)) * PARTS
        width = self.share_none * self.width[ids] + (self.share_one * (ids == self.one) + self.share_two * (ids == self.two)) * PARTS
        return start, width

    def find(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids whose spans hold the given places, with the spans' starts and widths."""
        low_one = self.share_none * self.below[self.one] + self.share_two * (self.one > self.two) * PARTS
        low_two = self.share_none * self.below[self.two] + self.share_one * (self.two > self.one) * PARTS
        together = self.one == self.two
        past_one = at >= low_one + self.share_none * self.width[self.one] + (self.share_one + self.share_two * together) * PARTS
        past_two = at >= low_two + self.share_none * self.width[self.two] + (self.share_two + self.share_one * together) * PARTS
        ids = np.where((at >= low_one) & ~past_one, self.one, self.two)
        before = (self.share_one * past_one + self.share_two * past_two) * PARTS
        other = np.flatnonzero(((at < low_one) | past_one) & ((at < low_two) | past_two))
        ids[other] = self.holder[(at - before)[other] // self.share_none[other]]
        width = self.share_none * self.width[ids] + (self.share_one * (ids == self.one) + self.share_two * (ids == self.two)) * PARTS
        return ids.astype(np.int64), self.share_none * self.below[ids] + before, width

    def learn(self, ids: np.ndarray) -> None:
        fresh = (ids << 2).astype(np.int32)
        early = self.step < 64 or self.step % 8 == 0
        for k, guess in enumerate((self.one, self.two)):
            said, state, right = self.said[k], self.state[k], guess == ids
            if early:
                self.tried[k] += np.bincount(state * 2 + right, minlength=8)
            self.after[k][self.place[k]] = np.where(right, said + (state < 3), np.where(state > 0, said - 1, fresh))
        self.place[1] = (self.place[0] * 0x9E3779B1 + ids * 0x85EBCA6B >> 7) & (_PAIRS - 1)
        self.place[0] = ids
        self.recent.append(ids)
        self.step += 1
        if self.step % 64 == 0 or self.step & (self.step - 1) == 0:
            self._count()


def _lanes(n: int) -> int:
    return max(1, min(LANES, n // 256))


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Write ids below ``vocabulary_size`` as one block."""
    n, lanes = len(ids), _lanes(len(ids))
    model = _Model(vocabulary_size, lanes)
    low, width = np.zeros(lanes, dtype=_U), np.full(lanes, 2**64 - 1, dtype=_U)
    owners, words = [], []
    # Lane k has the ids k * steps to (k + 1) * steps; the last lanes may be shorter or empty.
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, dtype=np.int64)
    grid[:n] = ids
    grid = grid.reshape(lanes, steps).T.copy()
    for row in grid:
        model.predict()
        start, part = model.span(row)
        unit = width >> _U(28)
        low += unit * start.astype(_U)
        width = unit * part.astype(_U)
        while True:
            same = (low ^ (low + width)) < _TOP
            out = np.flatnonzero(same | (width < _BOTTOM))
            if not len(out):
                break
            width[out] = np.where(same[out], width[out], -low[out] & (_BOTTOM - _U(1)))
            owners.append(out)
            words.append((low[out] >> _U(48)).astype("<u2"))
            low[out] <<= _U(16)
            width[out] <<= _U(16)
        model.learn(row)
    for k in (48, 32, 16, 0):
        owners.append(np.arange(lanes))
        words.append((low >> _U(k)).astype("<u2"))
    owner = np.concatenate(owners).astype(np.uint16)
    stream = np.concatenate(words)[np.argsort(owner, kind="stable")]
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + stream.tobytes()
    block = _HEAD.pack(_MARK, vocabulary_size, lanes, n) + body
    return block + struct.pack("<I", zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Read the ids of one block; a damaged block raises ValueError."""
    mark, vocabulary_size, lanes, n = _HEAD.unpack_from(block)
    if mark != _MARK or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("not a whole block of token ids")
    sizes = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.concatenate([np.frombuffer(block[_HEAD.size + 4 * lanes : -4], "<u2"), np.zeros(4, "<u2")]).astype(_U)
    at = np.cumsum(sizes) - sizes
    code = np.zeros(lanes, dtype=_U)
    for _ in range(4):
        code = (code << _U(16)) | words[at]
        at += 1
    model = _Model(vocabulary_size, lanes, reading=True)
    low, width = np.zeros(lanes, dtype=_U), np.full(lanes, 2**64 - 1, dtype=_U)
    out = np.zeros((-(-n // lanes), lanes), dtype=np.int64)
    for row in out:
        model.predict()
        unit = width >> _U(28)
        ids, start, part = model.find(np.minimum((code - low) // unit, _U(SHARES * PARTS - 1)).astype(np.int64))
        row[:] = ids
        low += unit * start.astype(_U)
        width = unit * part.astype(_U)
        while True:
            same = (low ^ (low + width)) < _TOP
            more = np.flatnonzero(same | (width < _BOTTOM))
            if not len(more):
                break
            width[more] = np.where(same[more], width[more], -low[more] & (_BOTTOM - _U(1)))
            code[more] = (code[more] << _U(16)) | words[at[more]]
            at[more] += 1
            low[more] <<= _U(16)
            width[more] <<= _U(16)
        model.learn(ids)
    return out.T.reshape(-1)[:n]
