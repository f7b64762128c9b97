"""Words of whole text columns as numpy arrays.

Texts are read as the UTF-8 bytes of an Arrow batch, so a batch is split, hashed
and counted in a few vectorised passes instead of one Python step per word.
Batches are cut into runs of documents of about ``CHUNK`` bytes; a longer
document forms a run of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 19
#: Bytes of rows that a task hands to Python at once. A longer row goes by itself.
BATCH = 1 << 22

_BYTES = np.arange(256)
#: Bytes of words between ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII digits, letters and everything outside ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, [*b"0123456789", *range(0x41, 0x5B), *range(0x61, 0x7B)])
#: Bytes that begin a character, so that counting them counts code points.
LEADING = (_BYTES & 0xC0) != 0x80
AS_IS = _BYTES.astype(np.uint8)
#: A-Z to a-z, every other byte unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Run(NamedTuple):
    """Consecutive documents of one batch and their words."""

    first_doc: int  # index in the batch
    data: np.ndarray  # bytes of all texts, one after another
    bounds: np.ndarray  # document d has data[bounds[d]:bounds[d + 1]]
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    words: np.ndarray  # document d has words[d]:words[d + 1] of them

    @property
    def docs(self) -> int:
        return len(self.bounds) - 1

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.docs), np.diff(self.words))


class Lines(NamedTuple):
    """The lines of a run that have a word."""

    start: np.ndarray  # in data
    end: np.ndarray
    first: np.ndarray  # line l has the words first[l]:last[l]
    last: np.ndarray
    lines: np.ndarray  # document d has lines[d]:lines[d + 1] of them


def small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself, after its session is told to hand rows to Python in batches of ``BATCH`` bytes.

    By default a batch holds up to 64 MB, which tasks keep several times over, in the JVM and in Python.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
    return df


def lines(run: Run) -> Lines:
    breaks = np.flatnonzero(run.data == 0x0A)
    start = np.unique(np.concatenate([run.bounds[:-1], breaks + 1]))
    start = start[start < len(run.data)]
    end = np.append(start, len(run.data))[1:]
    end = end - ((end > start) & (run.data[np.maximum(end, 1) - 1] == 0x0A))
    first, last = np.searchsorted(run.start, start), np.searchsorted(run.start, end)
    worded = last > first
    start = start[worded]
    return Lines(start, end[worded], first[worded], last[worded], np.searchsorted(start, run.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = AS_IS) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``; equal bytes (after ``fold``) give equal hashes.

    A polynomial over prefix sums: each span costs two lookups, however long it is.
    """
    n = len(data) + 1
    if len(_powers[0]) < n:
        size = max(n, CHUNK + 1)
        for i, base in enumerate((_STEP, _BACK)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_CODES[fold][data] * _powers[0][: n - 1], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def runs(texts: pa.Array, word: np.ndarray = NOT_SPACE) -> Iterator[Run]:
    """Cut a string column into runs of documents and find their words. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        bounds = offsets[first : last + 1]
        yield _split(first, data[bounds[0] : bounds[-1]], bounds - bounds[0], word)
        first = last


def _split(first: int, data: np.ndarray, bounds: np.ndarray, word: np.ndarray) -> Run:
    inside = word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Run(first, data, bounds, start, end, np.searchsorted(start, bounds))


def longer(grams: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """From the hashes of (n-1)-word windows those of n-word windows, by start word.

    Windows run on across documents; callers keep those that end inside theirs.
    """
    if len(words) < n:
        return np.zeros(0, np.uint64)
    return grams[: len(words) - n + 1] * np.uint64(0xFF51AFD7ED558CCD) + words[n - 1 :]


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n-word windows, by start word."""
    grams = words
    for k in range(2, n + 1):
        grams = longer(grams, words, k)
    return mix(grams)


def per_doc(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each ``bounds[d]:bounds[d + 1]``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
