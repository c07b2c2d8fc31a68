"""Counting quotient filters of short sequences of word ids.

The ids of a sequence are packed into one long number, which is permuted by an
invertible mixing function. The first bits of the result, the quotient, say at
which slot of a table the entry belongs; the rest, the remainder, is stored in
the first free slot from there on. Entries stand in the order of their permuted
numbers, so filters can be merged like sorted lists, and since nothing of the
number is lost, every sequence can be read back with its exact count.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ROUNDS = 3


class Packing:
    """How ``length`` ids of ``bits`` bits each (0: none) are packed into limbs of 64 bits and permuted."""

    def __init__(self, length: int, bits: int):
        if bits > 32:
            raise ValueError("ids of over 32 bits are not supported")
        half = -(-length // 2)
        size = half if half * bits <= 64 else 64 // bits
        self.bits = bits
        self.groups = [list(range(k, min(k + size, length))) for k in range(0, length, size)]
        self.widths = [len(g) * bits for g in self.groups]
        #: Two short limbs are joined to one after they were permuted.
        self.joined = len(self.groups) == 2 and sum(self.widths) <= 64
        self.limb_widths = [sum(self.widths)] if self.joined else self.widths

    def _noise(self, limbs: list[np.ndarray], at: int, turn: int) -> np.ndarray:
        x = np.full(len(limbs[0]), turn * len(limbs) + at + 1, np.uint64)
        for j, limb in enumerate(limbs):
            if j != at:
                x = (x ^ limb) * _ODD
                x ^= x >> np.uint64(32)
        return (x * _ODD) >> np.uint64(64 - self.widths[at])

    def permute(self, ids: list[np.ndarray]) -> list[np.ndarray]:
        """Limbs of the permuted numbers of sequences, given as one array for each place."""
        limbs = []
        for group in self.groups:
            limb = np.zeros(len(ids[0]), np.uint64)
            for i in group:
                limb = limb << np.uint64(self.bits) | ids[i].astype(np.uint64)
            limbs.append(limb)
        for turn in range(_ROUNDS):
            for at in range(len(limbs)):
                limbs[at] = limbs[at] ^ self._noise(limbs, at, turn)
        return [limbs[0] << np.uint64(self.widths[1]) | limbs[1]] if self.joined else limbs

    def restore(self, limbs: list[np.ndarray]) -> list[np.ndarray]:
        """The ids of permuted numbers."""
        if self.joined:
            limbs = [limbs[0] >> np.uint64(self.widths[1]), limbs[0] & np.uint64((1 << self.widths[1]) - 1)]
        limbs = list(limbs)
        for turn in reversed(range(_ROUNDS)):
            for at in reversed(range(len(limbs))):
                limbs[at] = limbs[at] ^ self._noise(limbs, at, turn)
        ids = []
        for group, limb in zip(self.groups, limbs):
            ids += [limb >> np.uint64(self.bits * (len(group) - 1 - k)) & np.uint64((1 << self.bits) - 1) for k in range(len(group))]
        return ids


def summed(limbs: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct numbers with the sum of their ``counts`` (1 each if None)."""
    if not len(limbs[0]):
        return limbs, np.zeros(0, np.int64)
    if len(limbs) == 1 and counts is None:
        limbs = [np.sort(limbs[0])]
    else:
        order = np.argsort(limbs[0], kind="stable") if len(limbs) == 1 else np.lexsort(limbs[::-1])
        limbs = [x[order] for x in limbs]
        counts = None if counts is None else counts[order]
    new = np.zeros(len(limbs[0]), bool)
    new[0] = True
    for x in limbs:
        new[1:] |= x[1:] != x[:-1]
    first = np.flatnonzero(new)
    sums = np.diff(np.append(first, len(new))) if counts is None else np.add.reduceat(counts, first)
    return [x[first] for x in limbs], sums.astype(np.int64)


def _as_bytes(x: np.ndarray, width: int) -> np.ndarray:
    """Numbers of ``width`` bits as rows of bytes."""
    size = -(-width // 8)
    return x.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - size :]


def _from_bytes(rows: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(rows), 8), np.uint8)
    whole[:, 8 - rows.shape[1] :] = rows
    return whole.view(">u8").ravel().astype(np.uint64)


#: Columns of a filter as a row of a table.
COLUMNS = "entries long, quotient_bits int, occupied binary, run_ends binary, remainders binary, counters binary, large binary"


def build(limbs: list[np.ndarray], counts: np.ndarray, widths: list[int], prefix_bits: int) -> dict:
    """The filter of sorted distinct numbers that agree in their first ``prefix_bits`` bits.

    ``occupied`` marks the quotients that occur, ``run_ends`` the slots that hold
    the last remainder of a quotient. A slot has one byte for the count; counts
    over 254 have 255 there and follow in ``large``.
    """
    n, rest = len(counts), widths[0] - prefix_bits
    bits = min(rest, max(1, n.bit_length()))
    tail = limbs[0] & np.uint64((1 << rest) - 1)
    quotients = (tail >> np.uint64(rest - bits)).astype(np.int64)
    slots = np.arange(n) + np.maximum.accumulate(quotients - np.arange(n))
    ends = np.append(quotients[1:] != quotients[:-1], True)
    occupied, run_ends = np.zeros(1 << bits, bool), np.zeros(slots[-1] + 1, bool)
    occupied[quotients] = True
    run_ends[slots[ends]] = True
    parts = [_as_bytes(tail & np.uint64((1 << (rest - bits)) - 1), rest - bits)] + [_as_bytes(x, w) for x, w in zip(limbs[1:], widths[1:])]
    remainders = np.zeros((len(run_ends), sum(p.shape[1] for p in parts)), np.uint8)
    remainders[slots] = np.concatenate(parts, axis=1)
    counters = np.zeros(len(run_ends), np.uint8)
    counters[slots] = np.minimum(counts, 255)
    return {
        "entries": n, "quotient_bits": bits, "occupied": np.packbits(occupied).tobytes(), "run_ends": np.packbits(run_ends).tobytes(),
        "remainders": remainders.tobytes(), "counters": counters.tobytes(), "large": counts[counts > 254].astype("<i8").tobytes(),
    }


def entries(row: dict, widths: list[int], prefix: int, prefix_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted numbers and counts of a filter."""
    rest, bits = widths[0] - prefix_bits, row["quotient_bits"]
    counters = np.frombuffer(row["counters"], np.uint8)
    slots = np.flatnonzero(counters)
    ends = np.unpackbits(np.frombuffer(row["run_ends"], np.uint8))[: len(counters)]
    runs = np.cumsum(ends, dtype=np.int64) - ends  # ended before this slot
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], np.uint8)))[runs[slots]].astype(np.uint64)
    stored = [-(-w // 8) for w in [rest - bits, *widths[1:]]]
    remainders = np.frombuffer(row["remainders"], np.uint8).reshape(len(counters), sum(stored))[slots]
    parts = [_from_bytes(p) for p in np.split(remainders, np.cumsum(stored)[:-1], axis=1)]
    top = np.uint64(prefix << rest) if prefix_bits else np.uint64(0)
    counts = counters[slots].astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["large"], "<i8")
    return [top | quotients << np.uint64(rest - bits) | parts[0], *parts[1:]], counts


def merge(filters: list[tuple[list[np.ndarray], np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct numbers of all ``filters`` with their total counts."""
    return summed([np.concatenate(x) for x in zip(*[limbs for limbs, _ in filters])], np.concatenate([c for _, c in filters]))
