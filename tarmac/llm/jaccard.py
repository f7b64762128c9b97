"""Near-duplicate documents by a grouped prefix join on word shingles.

Shingles are ordered from rare to common. Two sets as similar as asked share a shingle among the
first few of this order (their prefixes), so only documents that meet in a prefix are compared.
Equal sets are one class from the start, and classes with equal size and prefix form one group,
which is looked up once; its members are brought back for the exact comparison.

Components don't need every link. Where very many documents meet, they are first compared with a
handful of pivots per round; classes already connected are not compared again. When this no longer pays,
all that still meet across components are compared, so no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.components import connected
from tarmac.llm.saving import concluded, saved
from tarmac.llm.words import LOWER, NOT_SPACE, Run, mix, runs, small_batches, span_hashes, windows

#: Shingles are counted in this many bins to tell common from rare ones. Sharing a bin makes a rare
#: shingle look common, which costs time but changes no result.
BINS = 1 << 20
_SLICE = 1 << 14
#: Bits that pick out the texts whose sets are compared, before anything is sent to other tasks.
_BITS = 1 << 24
#: Bits of the sketch that tells most dissimilar sets apart without their shingles; a multiple of 64.
SKETCH = 512
#: Where no more classes than this meet, they are compared with each other from the start.
CROWD = 50
#: Classes that a crowd is compared with in one round.
PIVOTS = 6


def _shingles(run: Run, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word shingles in order, and each document's bounds.

    A document with fewer words has one: the whole sequence.
    """
    words = span_hashes(run.data, run.start, run.end, LOWER)
    grams = windows(words, size)
    counts = np.diff(run.words)
    short = (counts > 0) & (counts < size)
    own = np.where(short, 1, np.maximum(counts - size + 1, 0))
    bounds = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(bounds[-1]) + np.repeat(run.words[:-1] - bounds[:-1], own)
    keys = grams[np.minimum(at, max(len(grams) - 1, 0))] if len(grams) else np.zeros(len(at), np.uint64)
    for d in np.flatnonzero(short):
        sequence = words[run.words[d] : run.words[d + 1]]
        keys[bounds[d]] = windows(sequence, len(sequence))[0] ^ np.uint64(len(sequence))
    return keys, bounds


def _bins(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(BINS - 1)).astype(np.int64)


def shingle_ranks(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """How common the shingles of each bin are over all documents, as a rank from 0 to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BINS, np.int64)
        for batch in batches:
            for run in runs(batch.column(0), NOT_SPACE):
                totals += np.bincount(_bins(_shingles(run, size)[0]), minlength=BINS)
        parts = totals.reshape(-1, _SLICE)
        lot = TaskContext.get().partitionId() // 256
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([lot] * len(parts), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            ["slice", "lot", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.int64) for x in rows["counts"]], axis=0)
        return pd.DataFrame({"slice": rows["slice"][:1], "lot": rows["lot"][:1], "counts": [total.tobytes()]})

    schema = "slice int, lot int, counts binary"
    counts = docs.select(text_col).transform(small_batches).mapInArrow(count, schema)
    for keys in (["slice", "lot"], ["slice"]):  # two steps, so that no group holds a part of every task
        counts = counts.groupBy(*keys).applyInPandas(add, schema)
    totals = np.zeros(BINS, np.int64)
    for row in counts.collect():  # BINS numbers in all
        totals[row["slice"] * _SLICE : (row["slice"] + 1) * _SLICE] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(16 * np.log2(1 + totals), 255).astype(np.uint8)


def _ordered_sets(run: Run, size: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Each document's distinct shingles, from rare to common: the rank is the top byte, 56 bits of hash follow."""
    keys, bounds = _shingles(run, size)
    keys = (ranks[_bins(keys)].astype(np.uint64) << np.uint64(56)) | (mix(keys) >> np.uint64(8))
    for first, last in zip(bounds, bounds[1:]):
        own = np.sort(keys[first:last])
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _fingerprint(own: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share."""
    return (int(mix(own).sum(dtype=np.uint64).view(np.int64)),
            int(mix(own * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))


def _sketch(own: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles fall on each of ``SKETCH`` bits. A shingle that only one of two sets has changes one bit at most."""
    return np.packbits(np.bincount((mix(own) % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).view(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, ranks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch.column(0), NOT_SPACE):
            sizes, prints, prefixes, sketches = [], [], [], []
            for own in _ordered_sets(run, size, ranks.value):
                n = len(own)
                sizes.append(n)
                prints.append(_fingerprint(own))
                sketches.append(_sketch(own))
                prefixes.append(own[: n - (percent * n + 99) // 100 + 1 if n else 0].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            prints = np.array(prints, np.int64).reshape(-1, 2)
            rest = [c.slice(run.first_doc, run.docs) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))),
                 pa.ListArray.from_arrays(pa.array(np.arange(run.docs + 1, dtype=np.int32) * (SKETCH // 64)), pa.array(np.concatenate(sketches)))],
                ["id", "row", "n", "f1", "f2", "prefix", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch], size: int, ranks, wanted) -> Iterator[pa.RecordBatch]:
    """Whole sets of the texts whose row is ``wanted``, and of the few that share its bit."""
    for batch in batches:
        slot = batch.column(1).to_numpy().view(np.uint64) & np.uint64(_BITS - 1)
        batch = batch.filter(pa.array((wanted.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1))
        for run in runs(batch.column(0), NOT_SPACE) if batch.num_rows else ():
            found = [(*_fingerprint(own), own.tobytes()) for own in _ordered_sets(run, size, ranks.value)]
            f1, f2, shingles = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(run.first_doc, run.docs), pa.array(f1, pa.int64()), pa.array(f2, pa.int64()),
                                              pa.array(shingles, pa.binary())], ["row", "f1", "f2", "shingles"])


def _bits(rows: DataFrame) -> np.ndarray:
    """A table of ``_BITS`` bits with those of ``row`` set."""
    slot = F.col("row").bitwiseAND(F.lit(_BITS - 1))
    words = rows.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast((row & {_BITS - 1}) & 63 as int))")).alias("bits"))
    table = np.zeros(_BITS // 64, np.int64)
    found = words.toPandas()
    table[found["at"].to_numpy(np.int64)] = found["bits"]
    return table.view(np.uint64)


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
            at = np.minimum(np.searchsorted(x, y), len(x) - 1)
            both = int((x[at] == y).sum())
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words lie between ASCII white space; A-Z is lower-cased. Returns one row per input row: the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable over links, the row's own included.

    A text with fewer words than ``size`` has its whole sequence as its only shingle. A text without
    words, or null, has none and is linked with nothing. Repeated rows are linked with each other;
    rows that only share an id are not. A row without id takes the smallest id it reaches, if any.
    Other columns are ignored, and an empty table gives an empty result.
    """
    spark, text = docs.sparkSession, F.col(f"`{text_col}`")
    row = F.xxhash64(F.col(f"`{id_col}`"), text)
    kind = docs.schema[id_col].dataType.simpleString()
    ranks = spark.sparkContext.broadcast(shingle_ranks(docs.select(text.alias("text")), "text", size))  # BINS bytes

    sets = saved(docs.select(text.alias("text"), F.col(f"`{id_col}`").alias("id"), row.alias("row")).transform(small_batches).mapInArrow(
        partial(_prefixes, size=size, percent=percent, ranks=ranks),
        f"id {kind}, row long, n long, f1 long, f2 long, prefix array<long>, sketch array<long>"), "shingle-prefixes")
    classes = saved(sets.where("n > 0").groupBy("n", "f1", "f2").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch")).withColumns(
        {"node": F.monotonically_increasing_id(), "set_group": F.xxhash64("n", "prefix")}), "shingle-classes")

    def whole(nodes: DataFrame) -> DataFrame:
        """The full shingle set of each node."""
        named = saved(nodes.join(classes.select("node", "row", "f1", "f2"), "node"), "compared")
        wanted = spark.sparkContext.broadcast(_bits(named))
        found = docs.select(text.alias("text"), row.alias("row")).transform(small_batches).mapInArrow(
            partial(_sets, size=size, ranks=ranks, wanted=wanted), "row long, f1 long, f2 long, shingles binary")
        return saved(found.join(named, ["row", "f1", "f2"]).select("node", "shingles").dropDuplicates(["node"]), "shingle-sets")

    roots = concluded(lambda: connected(_links(saved(_meetings(classes), "shingle-meetings"), classes.select("node", "sketch"), whole, percent), "a", "b").toDF("node", "root"), "components")

    reached = classes.select("n", "f1", "f2", "id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = reached.groupBy("root").agg(F.min("id").alias("component_id"))
    named = reached.join(lowest, "root").select("n", "f1", "f2", "component_id")
    return sets.select("id", "n", "f1", "f2").join(named, ["n", "f1", "f2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _meetings(classes: DataFrame) -> DataFrame:
    """Places (prefix shingles) that several classes share, with the classes (``node``, ``n``) that meet there.

    Only one class of each group is looked up; its places then hold for all members.
    """
    groups = classes.groupBy("set_group").agg(F.count("*").alias("members"), F.min("node").alias("head")).where("members > 1")
    members = saved(classes.select("set_group", "node", "n").join(groups, "set_group").select("head", "node", "n", "members"), "group-members")
    others = members.where("node != head")
    heads = classes.join(others.select("node"), "node", "left_anti")
    postings = heads.select("node", "n", F.explode("prefix").alias("place"))
    grouped = members.select(F.col("node").alias("head"), "members").where("members > 1").join(others.select("head").distinct(), "head")
    # A place of a group with several members is shared even if no other group has it.
    inside = postings.join(grouped.withColumnRenamed("head", "node"), "node").select("place")
    shared = postings.groupBy("place").agg(F.count("*").alias("k")).where("k > 1").select("place").union(inside).distinct()
    met = postings.join(shared, "place").select("place", "node", "n")
    return met.union(met.select("place", F.col("node").alias("head")).join(others, "head").select("place", "node", "n"))


def _comparable(a: Column, b: Column, percent: int) -> Column:
    """Sizes that allow the similarity asked for."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _promising(a: Column, b: Column, shared: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with at most ``shared`` shingles in both prefixes can be similar enough.

    Beyond the prefix that ends first, they share at most what that set has left.
    """
    left = lambda n: F.floor((n * percent + 99) / 100) - 1
    return (shared + F.greatest(left(a), left(b))) * (100 + percent) >= (a + b) * percent


def _alike(a: Column, b: Column, x: Column, y: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with sketches ``x`` and ``y`` can be similar enough: these differ in no more bits than the sets in shingles."""
    apart = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(SKETCH // 64)), F.lit(0))
    return apart * (100 + percent) <= (a + b) * (100 - percent)


def _links(meetings: DataFrame, sketches: DataFrame, whole: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that are similar enough: all that components need."""

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "compared-pairs")
        sets = whole(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
        b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
        return saved(pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").transform(small_batches).mapInArrow(partial(_similar, percent=percent), "a long, b long"), "links")

    crowded = saved(meetings.groupBy("place").agg(F.count("*").alias("k")).where(F.col("k") > CROWD).select("place"), "crowded-places")
    crowd = saved(meetings.join(crowded, "place"), "crowd")
    found, roots = _crowd_links(crowd, linked, percent)

    # Where few meet, all that are comparable are paired and their common places counted.
    few = meetings.join(crowded, "place", "left_anti")
    x, y = few.toDF("place", "a", "na"), few.toDF("place", "b", "nb")
    quiet = x.join(y, "place").where((F.col("a") < F.col("b")) & _comparable(F.col("na"), F.col("nb"), percent)).groupBy("a", "b", "na", "nb").agg(F.count("*").alias("shared"))
    places = crowd.groupBy("node").agg(F.count("*").alias("crowds"))
    for side in "a", "b":
        quiet = quiet.join(places.toDF(side, f"c{side}"), side, "left")
    more = F.least(F.coalesce("ca", F.lit(0)), F.coalesce("cb", F.lit(0)))
    quiet = quiet.where(_promising(F.col("na"), F.col("nb"), F.col("shared") + more, percent)).select("a", "b")

    # In a crowd, only classes of different components are, each pair at the first place it has in common.
    # Pairs that also meet where few do are among those above, so the common places here are all that matter.
    busy = crowd.groupBy("node", "n").agg(F.collect_list("place").alias("places")).join(roots, "node").join(sketches, "node")
    each = busy.select("node", "n", "root", "sketch", "places", F.explode("places").alias("place"))
    x, y = (each.toDF(*(f"{side}_{c}" for c in each.columns)) for side in "xy")
    common = F.array_intersect("x_places", "y_places")
    met = x.join(y, (F.col("x_place") == F.col("y_place")) & (F.col("x_root") < F.col("y_root")) & _comparable(F.col("x_n"), F.col("y_n"), percent)
                 & _alike(F.col("x_n"), F.col("y_n"), F.col("x_sketch"), F.col("y_sketch"), percent)
                 & _promising(F.col("x_n"), F.col("y_n"), F.size(common), percent) & (F.array_min(common) == F.col("x_place")))
    last = linked(quiet.union(met.select(F.least("x_node", "y_node"), F.greatest("x_node", "y_node"))).distinct())
    return last if found is None else last.union(found)


def _crowd_links(crowd: DataFrame, linked: Callable[[DataFrame], DataFrame], percent: int) -> tuple[DataFrame | None, DataFrame]:
    """Links found by comparing crowds with a few common pivots per round, and the components (``node``, ``root``) they make.

    Goes on while rounds leave clearly fewer pairs to compare, and until these are no more than the crowd has entries.
    """
    roots = crowd.select("node").distinct().withColumn("root", F.col("node"))
    found, before, rounds = None, None, 0
    while True:
        here = crowd.join(roots, "node")
        sizes = here.groupBy("place", "root").agg(F.count("*").alias("k")).groupBy("place").agg(F.sum("k").alias("k"), F.sum(F.col("k") * F.col("k")).alias("own"))
        entries, pairs = sizes.agg(F.coalesce(F.sum("k"), F.lit(0)), F.coalesce(F.sum((F.col("k") * F.col("k") - F.col("own")) / 2), F.lit(0.0))).first()
        if pairs <= entries or before is not None and pairs > 0.7 * before:
            return found, roots
        draws = [F.min(F.struct(F.xxhash64("node", F.lit(rounds * PIVOTS + i)).alias("draw"), "node", "n", "root")) for i in range(PIVOTS)]
        pivots = here.groupBy("place").agg(F.array_distinct(F.array(*draws)).alias("pivots"))
        # A class looks up the pivots of each of its places, and is then paired once with each of them.
        apart = lambda p: (F.col("root") != p["root"]) & _comparable(F.col("n"), p["n"], percent)
        others = here.join(pivots, "place").select("node", F.transform(F.filter("pivots", apart), lambda p: p["node"]).alias("others")).where(F.size("others") > 0)
        met = others.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others")).select("node", F.explode("others").alias("other"))
        new = linked(met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
        found = new if found is None else found.union(new)
        moved = connected(found, "a", "b").toDF("node", "to")
        roots = saved(crowd.select("node").distinct().join(moved, "node", "left").select("node", F.coalesce("to", "node").alias("root")), "roots")
        before, rounds = pairs, rounds + 1
