"""Find benchmark passages in training texts with a positional inverted index.

The index is stored once and can be searched again for other benchmarks. Each of its rows covers a
block of whole documents and holds, for every word of the block, the sorted positions where it stands.
A search looks up the words of each passage window in the block's lists, starts from the rarest of
them and intersects the lists, shifted by the words' places in the window. Blocks are independent, so
a frequent word or passage never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.saving import saved
from tarmac.llm.words import ALPHANUMERIC, LOWER, runs, small_batches, span_hashes

#: Characters of benchmark text searched for in one pass over the index; more text takes more passes.
PASS_CHARS = 8_000_000
#: Positions compared at once in a block.
_AT_ONCE = 1 << 21


def index_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every word of every whole text; returns the saved index.

    Words are runs of ASCII letters (lower-cased), digits and characters outside ASCII. A row has
    ``block`` (its number), ``ids`` and ``n_words`` of its documents, and as packed arrays the hashes of its
    ``words`` in order, how often each occurs (``counts``) and the ``positions`` in the block, word by word.
    Null and empty texts have no words but keep their place in ``ids``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"ids array<{kind}>, n_words array<long>, words binary, counts binary, positions binary"
    blocks = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{id_col}`").alias("id")).transform(small_batches).mapInArrow(_blocks, schema)
    return saved(blocks.withColumn("block", F.monotonically_increasing_id()), "word-positions")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch.column(0), ALPHANUMERIC):
            hashes = span_hashes(run.data, run.start, run.end, LOWER)
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            words, counts = np.unique(hashes[order], return_counts=True)
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [whole(batch.column(1).slice(run.first_doc, run.docs)), whole(pa.array(np.diff(run.words).astype(np.int64))),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (words, counts.astype(np.int32), order))],
                ["ids", "n_words", "words", "counts", "positions"])


class Windows(NamedTuple):
    """Word windows of some passages."""

    words: np.ndarray  # hashes of the passages' words, one passage after another
    start: np.ndarray  # of each window, in words
    size: np.ndarray
    item: np.ndarray  # the passage's place in ids
    ids: list


def passage_windows(passages: pa.Table, size: int) -> Windows:
    """All windows of ``size`` words; a shorter passage is one window. Columns: id and text."""
    words, start, sizes, item, before, first = [], [], [], [], 0, 0
    for batch in passages.to_batches():
        for run in runs(batch.column(1), ALPHANUMERIC):
            words.append(span_hashes(run.data, run.start, run.end, LOWER))
            for d, (a, b) in enumerate(zip(run.words, run.words[1:])):
                if b > a:
                    own = np.arange(max(1, b - a - size + 1))
                    start.append(before + a + own)
                    sizes.append(np.full(len(own), min(size, b - a)))
                    item.append(np.full(len(own), first + run.first_doc + d))
            before += len(run.start)
        first += batch.num_rows
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return Windows(join(words, np.uint64), *(join(x, np.int64) for x in (start, sizes, item)), passages.column(0).to_pylist())


def find_passages(index: DataFrame, passages: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  size: int = 13, reach: int = 26) -> DataFrame:
    """Where windows of ``size`` consecutive passage words occur in the indexed documents.

    Returns one row per document, passage and stretch: ``block`` and ``doc`` (the place in the index row),
    ``item``, ``kind``, and the stretch's words from ``start`` to before ``end``. A ``phrase`` holds whole windows
    word for word. A ``near`` match holds all words of a window, in any order, within ``reach`` words of the
    rarest; phrases are near matches too. Passages without words match nothing.
    """
    spark = index.sparkSession
    text = F.col(f"`{text_col}`")
    passages = passages.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    passes = max(1, -(-(passages.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS))
    kind = passages.schema["id"].dataType.simpleString()
    schema = f"block long, doc int, item {kind}, kind string, start long, end long"
    found = None
    for k in range(passes):
        some = passages.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        windows = spark.sparkContext.broadcast(passage_windows(some.toArrow(), size))  # about PASS_CHARS characters
        hits = index.select("block", "n_words", "words", "counts", "positions").transform(small_batches).mapInArrow(
            partial(_search, windows=windows, reach=reach, kind=index.sparkSession.createDataFrame([], schema).schema["item"].dataType), schema)
        found = hits if found is None else found.union(hits)
    return found


def _search(batches: Iterator[pa.RecordBatch], windows, reach: int, kind) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_type

    ids = pa.array(windows.value.ids, to_arrow_type(kind))
    for batch in batches:
        for block, n_words, *lists in zip(*(batch.column(i) for i in range(5))):
            words, counts, positions = (np.frombuffer(x.as_buffer(), t) for x, t in zip(lists, (np.uint64, np.int32, np.int32)))
            bounds = np.concatenate([[0], np.cumsum(n_words.values.to_numpy())]).astype(np.int64)
            for name, (doc, item, start, end) in zip(("phrase", "near"), _matches(windows.value, words, counts, positions, bounds, reach)):
                n = len(doc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block.as_py())), pa.array(doc.astype(np.int32)), ids.take(pa.array(item)), pa.array([name] * n, pa.string()),
                     pa.array(start - bounds[doc]), pa.array(end - bounds[doc])], ["block", "doc", "item", "kind", "start", "end"])


def _matches(windows: Windows, words: np.ndarray, counts: np.ndarray, positions: np.ndarray, bounds: np.ndarray, reach: int):
    """Stretches (document, passage, start, end) of phrases and of near matches in one block."""
    none = np.zeros((4, 0), np.int64)
    if not len(words) or not len(windows.words):
        return none, none
    term = np.minimum(np.searchsorted(words, windows.words), len(words) - 1)
    known = words[term] == windows.words
    seen = np.concatenate([[0], np.cumsum(known)])
    open_ = np.flatnonzero(seen[windows.start + windows.size] - seen[windows.start] == windows.size)
    if not len(open_):
        return none, none
    start, size, item = windows.start[open_], windows.size[open_], windows.item[open_]
    place = np.arange(size.max())
    inside = place < size[:, None]
    terms = term[np.minimum(start[:, None] + place, len(term) - 1)]
    # Places of each window from its rarest word in this block to its most frequent.
    order = np.argsort(np.where(inside, counts[terms], np.iinfo(np.int32).max), axis=1, kind="stable")
    lists = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    at = np.empty(len(positions), np.int32)
    at[positions] = np.repeat(np.arange(len(words), dtype=np.int32), counts)
    total = len(positions)
    keys = np.repeat(np.arange(len(words), dtype=np.int64), counts) * total + positions
    first = terms[np.arange(len(terms)), order[:, 0]]
    phrases, near = [none], [none]
    sums = np.cumsum(counts[first], dtype=np.int64)
    cuts = np.unique(np.searchsorted(sums, np.arange(0, sums[-1] + _AT_ONCE, _AT_ONCE)))
    for a, b in zip([0, *(cuts[1:-1])], [*(cuts[1:-1]), len(first)]):
        each = counts[first[a:b]]
        window = np.repeat(np.arange(a, b), each)
        step = np.arange(len(window)) - np.repeat(np.cumsum(each) - each, each)
        anchor = positions[lists[first[window]] + step].astype(np.int64)
        doc = np.searchsorted(bounds, anchor, "right") - 1
        phrases.append(_phrases(window, anchor, doc, terms, order, size, item, at, bounds))
        near.append(_near(window, anchor, doc, terms, order, size, item, keys, total, bounds, reach))
    return _stretches(np.concatenate(phrases, 1)), _stretches(np.concatenate(near, 1))


def _phrases(window, anchor, doc, terms, order, size, item, at, bounds) -> np.ndarray:
    start = anchor - order[window, 0]
    keep = (start >= bounds[doc]) & (start + size[window] <= bounds[doc + 1])
    for k in range(1, order.shape[1]):
        window, start, doc = window[keep], start[keep], doc[keep]
        place = order[window, k]
        done = k >= size[window]
        keep = done | (at[np.where(done, 0, start + place)] == terms[window, place])
    window, start, doc = window[keep], start[keep], doc[keep]
    return np.stack([doc, item[window], start, start + size[window]])


def _near(window, anchor, doc, terms, order, size, item, keys, total, bounds, reach) -> np.ndarray:
    low, high = np.maximum(anchor - reach, bounds[doc]), np.minimum(anchor + reach, bounds[doc + 1] - 1)
    start, end = anchor, anchor
    for k in range(1, order.shape[1]):
        done = k >= size[window]
        wanted = terms[window, order[window, k]].astype(np.int64) * total
        found = np.minimum(np.searchsorted(keys, wanted + low), len(keys) - 1)
        there = keys[found] - wanted
        keep = done | (there >= low) & (there <= high)
        start, end = np.where(done, start, np.minimum(start, there)), np.where(done, end, np.maximum(end, there))
        window, doc, low, high, start, end = (x[keep] for x in (window, doc, low, high, start, end))
    return np.stack([doc, item[window], start, end + 1])


def _stretches(found: np.ndarray) -> np.ndarray:
    """Join overlapping matches of one passage in one document."""
    doc, item, start, end = found[:, np.lexsort((found[2], found[1], found[0]))]
    if not len(doc):
        return found
    fresh = np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))
    # Ends only grow within a passage and document, so a running maximum that restarts there tells gaps.
    group = np.cumsum(fresh)
    shift = group * (end.max() + 1)
    reached = np.maximum.accumulate(end + shift) - shift
    fresh[1:] |= start[1:] > reached[:-1]
    at = np.flatnonzero(fresh)
    return np.stack([doc[at], item[at], start[at], np.maximum.reduceat(end, at)])


def contamination(index: DataFrame, found: DataFrame) -> DataFrame:
    """One row per indexed document: ``id``, ``n_words``, ``n_hit`` (words inside phrases), ``items`` (the passages
    with phrases, as sorted text) and ``near_items`` (those with near matches). Passages without id add hits only."""
    each = index.select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("doc", "of")).select(
        "block", "doc", F.col("of.ids").alias("id"), F.col("of.n_words").alias("n_words"))
    phrase = F.col("kind") == "phrase"
    by_doc = found.groupBy("block", "doc").agg(
        F.array_sort(F.collect_set(F.when(phrase, F.col("item").cast("string")))).alias("items"),
        F.array_sort(F.collect_set(F.when(phrase, F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("near_items"))
    # Spans in order: each adds the words that lie beyond the furthest end so far.
    zero = F.struct(F.lit(0).cast("long").alias("reached"), F.lit(0).cast("long").alias("n"))
    grow = lambda acc, s: F.struct(F.greatest(acc["reached"], s["end"]).alias("reached"),
                                   (acc["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(acc["reached"], s["start"]))).alias("n"))
    hits = by_doc.select("block", "doc", "items", "near_items", F.aggregate("spans", zero, grow)["n"].alias("n_hit"))
    none = F.array().cast("array<string>")
    return each.join(hits, ["block", "doc"], "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"))
