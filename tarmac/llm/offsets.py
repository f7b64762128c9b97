"""Sets of text offsets that find their k-th member without being unpacked."""

from __future__ import annotations

from bisect import bisect_right
from typing import NamedTuple

import numpy as np

_BITS = 16
_SPAN = 1 << _BITS


class Array(NamedTuple):
    """Members one by one, for few of them."""

    members: np.ndarray

    def select(self, k: int) -> int:
        return int(self.members[k])


class Bitmap(NamedTuple):
    """A bit per offset, for many members without order; ``before`` counts the bits ahead of each word."""

    words: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, "right")) - 1
        bits = np.unpackbits(self.words[at : at + 1].view(np.uint8), bitorder="little")
        return 64 * at + int(np.flatnonzero(bits)[k - self.before[at]])


class Runs(NamedTuple):
    """Stretches of neighbouring members; ``before`` counts the members ahead of each stretch."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[at]) + k - int(self.before[at])


def _container(members: np.ndarray) -> Array | Bitmap | Runs:
    """The smallest form for ascending members below 65,536."""
    first = np.flatnonzero(np.diff(members, prepend=-2) != 1)
    if 2 * len(first) < min(len(members), _SPAN // 16):
        return Runs(members[first].astype(np.uint16), first)
    if len(members) <= _SPAN // 16:
        return Array(members.astype(np.uint16))
    marks = np.zeros(_SPAN, np.uint8)
    marks[members] = 1
    words = np.packbits(marks, bitorder="little").view(np.uint64)
    return Bitmap(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64)]))


class OffsetSet:
    """Ascending offsets, kept in containers of 65,536 values each.

    ``select(k)`` finds the container by its running count of members, then the member inside it.
    """

    def __init__(self, offsets: np.ndarray):
        keys, first = np.unique(offsets >> _BITS, return_index=True)
        bounds = [*first.tolist(), len(offsets)]
        self._keys = keys.tolist()
        self._before = bounds[:-1]
        self._containers = [_container(offsets[a:b] & (_SPAN - 1)) for a, b in zip(bounds, bounds[1:])]
        self._count = len(offsets)

    def __len__(self) -> int:
        return self._count

    def select(self, k: int) -> int:
        """The member that has ``k`` smaller ones."""
        if not 0 <= k < self._count:
            raise IndexError(k)
        at = bisect_right(self._before, k) - 1
        return (self._keys[at] << _BITS) + self._containers[at].select(k - self._before[at])
