"""Adaptive arithmetic coding of token ids, many blocks at a time.

Ids are cut into blocks of equal length that share no adaptive state, so each
can be decoded alone. An id is predicted in three ways: as the id that last
followed the two ids before it (order 2), as the one that last followed the id
before it (order 1), and by the frequencies stored with the blocks (order 0).
How far each prediction is trusted adapts to how often it was right in the
block. All blocks take each step together, as lanes of NumPy arrays.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK_IDS = 512
CONTEXTS = 512  # remembered followers for each order and block
U = np.uint64
ONE = U(1 << 16)  # probabilities and stored frequencies add up to this
THIN = U(1 << 40)  # a narrower interval is cut at the next boundary, so that its first bits are settled
LOW_TRUST, HIGH_TRUST = U(512), U(61440)


class Coded(NamedTuple):
    """Coded blocks: number of ids, order-0 frequencies, and length, checksum and content of each block.

    A block's checksum covers all that it is decoded with: number, frequencies and content.
    """

    n: int
    frequencies: bytes
    sizes: list[int]
    checksums: list[int]
    payload: bytes


class Predictor:
    """What each block has seen so far: followers of contexts and trust in each order."""

    def __init__(self, lanes: int):
        self.row = np.arange(lanes) * CONTEXTS
        self.after_two = np.zeros(lanes * CONTEXTS, np.uint16)
        self.after_one = np.zeros(lanes * CONTEXTS, np.uint16)
        self.last = self.before = np.zeros(lanes, np.int64)
        self.trust_two, self.trust_one = np.full(lanes, 4096, U), np.full(lanes, 8192, U)

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Guesses of order 2 and 1, and the shares of the interval given to them."""
        self.two = self.row + ((self.last * 5 + self.before * 1237) & (CONTEXTS - 1))
        self.one = self.row + (self.last & (CONTEXTS - 1))
        return (self.after_two[self.two], self.after_one[self.one], self.trust_two,
                ((ONE - self.trust_two) * self.trust_one) >> U(16))

    def learn(self, ids: np.ndarray, hit_two: np.ndarray, hit_one: np.ndarray) -> None:
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.before, self.last = self.last, ids.astype(np.int64)
        self.trust_two = np.clip(self.trust_two - (self.trust_two >> U(5)) + (hit_two * U(2048)), LOW_TRUST, HIGH_TRUST)
        toward = self.trust_one - (self.trust_one >> U(5)) + (hit_one * U(2048))
        self.trust_one = np.where(hit_two, self.trust_one, np.clip(toward, LOW_TRUST, HIGH_TRUST))


def settled(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose interval has settled its first 16 bits, after cutting those that got too thin."""
    same = (low ^ (low + width)) < U(1 << 48)
    thin = (width < THIN) & ~same
    if thin.any():
        width = np.where(thin, (~low + U(1)) & (THIN - U(1)), width)
    return same | thin, width


def stored_frequencies(ids: np.ndarray) -> np.ndarray:
    """Order-0 frequencies that add up to ``ONE``, at least 1 for each id that occurs."""
    counts = np.bincount(ids)
    seen = counts > 0
    out = np.where(seen, 1 + counts * (int(ONE) - int(seen.sum())) // len(ids), 0)
    out[counts.argmax()] += int(ONE) - out.sum()
    return out


def checksum_of_table(n: int, frequencies: bytes) -> int:
    """Where the checksum of each block starts from."""
    return zlib.crc32(frequencies, n)


def encode(ids: np.ndarray, block: int = BLOCK_IDS) -> Coded:
    """Code ids below 65,536; an empty array has no blocks."""
    n = len(ids)
    if not n:
        return Coded(0, b"", [], [], b"")
    if ids.max() >= int(ONE):
        raise ValueError("ids must be below 65536")
    frequencies = stored_frequencies(ids)
    frequency, below = frequencies.astype(U), (np.cumsum(frequencies) - frequencies).astype(U)
    steps = min(block, n)
    lanes = -(-n // steps)
    columns = np.full(lanes * steps, ids[0], np.uint16)
    columns[:n] = ids
    columns = np.ascontiguousarray(columns.reshape(lanes, steps).T)
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0))
    words, used = np.zeros((lanes, 3 * steps + 4), "<u2"), np.zeros(lanes, np.int64)
    model = Predictor(lanes)
    for now in columns:
        two, one, share_two, share_one = model.guess()
        hit_two = two == now
        hit_one = (one == now) & ~hit_two
        rest = ONE - share_two - share_one
        start = np.where(hit_two, U(0), np.where(hit_one, share_two << U(16), ((share_two + share_one) << U(16)) + rest * below[now]))
        size = np.where(hit_two, share_two << U(16), np.where(hit_one, share_one << U(16), rest * frequency[now]))
        unit = width >> U(32)
        low = low + unit * start
        width = unit * size
        ready, width = settled(low, width)
        at = np.flatnonzero(ready)
        while len(at):
            a = low[at]
            words[at, used[at]] = a >> U(48)
            used[at] += 1
            low[at] = a = a << U(16)
            width[at] = w = width[at] << U(16)
            ready, w = settled(a, w)
            width[at] = w
            at = at[ready]
        model.learn(now, hit_two, hit_one)
    for _ in range(4):
        words[np.arange(lanes), used] = low >> U(48)
        used += 1
        low = low << U(16)
    parts = [words[i, :u].tobytes() for i, u in enumerate(used.tolist())]
    shared = frequencies.astype("<u4").tobytes()
    start = checksum_of_table(n, shared)
    return Coded(n, shared, [len(p) for p in parts], [zlib.crc32(p, start) for p in parts], b"".join(parts))


def decode(coded: Coded, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids that ``encode`` was given; raises ValueError naming a block that fails its checksum."""
    if not coded.n:
        return np.empty(0, "<u4")
    ends, start = np.cumsum(coded.sizes), checksum_of_table(coded.n, coded.frequencies)
    for i, (end, size, checksum) in enumerate(zip(ends.tolist(), coded.sizes, coded.checksums)):
        if zlib.crc32(coded.payload[end - size:end], start) != checksum:
            raise ValueError(f"block {i} is damaged")
    frequencies = np.frombuffer(coded.frequencies, "<u4")
    frequency, below = frequencies.astype(U), (np.cumsum(frequencies) - frequencies).astype(U)
    id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint16), frequencies)
    steps, lanes = min(block, coded.n), len(coded.sizes)
    words = np.concatenate([np.frombuffer(coded.payload, "<u2").astype(U), np.zeros(4, U)])
    read = (ends - coded.sizes) // 2
    code = np.zeros(lanes, U)
    for _ in range(4):
        code = (code << U(16)) | words[read]
        read += 1
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0))
    columns = np.empty((steps, lanes), np.uint16)
    model = Predictor(lanes)
    for now in columns:
        two, one, share_two, share_one = model.guess()
        unit = width >> U(32)
        value = np.minimum((code - low) // unit, U((1 << 32) - 1))
        known = share_two + share_one
        rest = ONE - known
        hit_two = value < share_two << U(16)
        hit_one = (value < known << U(16)) & ~hit_two
        other = ~(hit_two | hit_one)
        place = np.where(other, value - (known << U(16)), U(0)) // rest
        free = id_at[place]
        now[:] = np.where(hit_two, two, np.where(hit_one, one, free))
        start = np.where(hit_two, U(0), np.where(hit_one, share_two << U(16), (known << U(16)) + rest * below[free]))
        size = np.where(hit_two, share_two << U(16), np.where(hit_one, share_one << U(16), rest * frequency[free]))
        low = low + unit * start
        width = unit * size
        ready, width = settled(low, width)
        at = np.flatnonzero(ready)
        while len(at):
            code[at] = (code[at] << U(16)) | words[read[at]]
            read[at] += 1
            low[at] = a = low[at] << U(16)
            width[at] = w = width[at] << U(16)
            ready, w = settled(a, w)
            width[at] = w
            at = at[ready]
        model.learn(now, hit_two, hit_one)
    return columns.T.reshape(-1)[:coded.n].astype("<u4")
