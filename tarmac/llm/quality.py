"""Document quality without labels: overlapping heuristics vote, a label model weighs them, a linear scorer generalises."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.linear import Linear, Rows, distinct, fit, sigmoid, training_rows
from tarmac.llm.saving import saved
from tarmac.llm.words import NOT_SPACE, Run, per_doc, runs, small_batches, span_hashes, windows

_B = np.arange(256)
_UPPER = (_B >= 0x41) & (_B <= 0x5A)
_LETTER = _UPPER | ((_B >= 0x61) & (_B <= 0x7A)) | (_B >= 0x80)
_SYMBOL = np.isin(_B, list(b"#$%&*+<=>@\\^_`{|}~"))
_CALL = np.isin(_B, list(b"!?"))
_PLAIN = _LETTER | np.isin(_B, list(b"0123456789 \n.,;:'\"-()+@"))

#: Labellers: a measure of the text, up to which value they vote for good and from which for bad. In between, and for
#: texts under 5 words, they abstain. Their reach overlaps on purpose; how far to trust each is learned.
LABELLERS = {
    "symbols": (0.02, 0.15),  # symbols per word
    "capitals": (0.15, 0.5),  # capitals among letters
    "calls": (0.03, 0.2),  # exclamation and question marks per word
    "repeats": (0.1, 0.4),  # words in 5-word sequences found more than once
    "long_repeats": (0.05, 0.3),  # the same for 10-word sequences
    "stutter": (0.02, 0.2),  # words equal to the one before
    "odd_characters": (0.03, 0.12),  # characters that prose rarely has
    "long_words": (0.02, 0.15),  # words of more than 30 bytes
}
_MIN_WORDS = 5
GOOD, BAD, ABSTAIN = 0, 1, 2

#: Shapes of characters for the scorer: letters, capitals, digits and spaces by kind, other ASCII by itself.
_SHAPE = np.where(_LETTER & ~_UPPER, 1, np.where(_UPPER, 2, np.where((_B >= 0x30) & (_B <= 0x39), 3, np.where(~NOT_SPACE, 4, 5 + _B % 59))))
DIMS = 1 << 18
_STEPS = 10  # a measure's value becomes one of so many features


def measures(run: Run) -> np.ndarray:
    """One column per labeller, one row per document."""
    words = np.maximum(np.diff(run.words), 1)
    size = np.maximum(np.diff(run.bounds), 1)
    count = lambda table: per_doc(table[run.data], run.bounds)
    hashes = span_hashes(run.data, run.start, run.end)
    again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    again[run.words[:-1][np.diff(run.words) > 0]] = False
    return np.stack([count(_SYMBOL) / words, count(_UPPER) / np.maximum(count(_LETTER), 1), count(_CALL) / words,
                     _repeated(run, hashes, 5) / words, _repeated(run, hashes, 10) / words, per_doc(again, run.words) / words,
                     1 - count(_PLAIN) / size, per_doc(run.end - run.start > 30, run.words) / words], 1)


def _repeated(run: Run, hashes: np.ndarray, n: int) -> np.ndarray:
    """Per document, the words inside n-word sequences that it holds more than once."""
    grams, found = windows(hashes, n), np.zeros(run.docs)
    for d in np.flatnonzero(np.diff(run.words) > n):
        own = grams[run.words[d] : run.words[d + 1] - n + 1]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            edges = np.zeros(len(own) + n)
            again = np.isin(own, twice)
            edges[:-n] += again
            edges[n:] -= again
            found[d] = (np.cumsum(edges)[:-1] > 0).sum()
    return found


def votes(run: Run) -> np.ndarray:
    found = measures(run)
    low, high = np.array(list(LABELLERS.values())).T
    out = np.where(found <= low, GOOD, np.where(found >= high, BAD, ABSTAIN))
    return np.where((np.diff(run.words) < _MIN_WORDS)[:, None], ABSTAIN, out)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base = 3 ** np.arange(len(LABELLERS))
    for batch in batches:
        for run in runs(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.first_doc, run.docs), pa.array(votes(run) @ base)], ["row", "votes"])


class LabelModel(NamedTuple):
    good: float  # share of good documents
    says: np.ndarray  # [labeller, truth, vote] = probability of the vote

    def accuracy(self) -> dict[str, float]:
        """How often each labeller is right when it votes."""
        prior = np.array([self.good, 1 - self.good])
        right = self.says[:, GOOD, GOOD] * prior[0] + self.says[:, BAD, BAD] * prior[1]
        spoke = (self.says[:, :, :ABSTAIN].sum(2) * prior).sum(1)
        return dict(zip(LABELLERS, right / np.maximum(spoke, 1e-12)))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[LabelModel, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of votes) and how many documents have each.

    Returns the model and each pattern's posterior probability of good. The start is the majority vote,
    where a doubt counts for good: most labellers stay silent about most faults.
    """
    weight = counts / max(counts.sum(), 1)
    posterior = np.where((patterns == BAD).any(1), 0.2, 0.9)
    hot = np.eye(3)[patterns]  # pattern, labeller, vote
    for _ in range(rounds):
        truth = np.stack([posterior, 1 - posterior], 1) * weight[:, None]
        says = np.einsum("pt,plv->ltv", truth, hot) + 1e-4
        says /= says.sum(2, keepdims=True)
        good = float(np.clip(truth[:, 0].sum(), 0.01, 0.99))
        odds = np.log(good / (1 - good)) + np.einsum("plv,lv->p", hot, np.log(says[:, GOOD] / says[:, BAD]))
        posterior = sigmoid(odds)
    return LabelModel(good, says), posterior


def _features(run: Run) -> Rows:
    """Hashed sequences of four character shapes, as shares, and one feature per measure and step."""
    shape = _SHAPE[run.data].astype(np.uint32)
    codes = np.zeros(len(shape), np.uint32)
    for k in range(4):
        codes[: len(shape) - k] = codes[: len(shape) - k] * np.uint32(64) + shape[k:]
    keys = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(15)).astype(np.int64)  # below half of DIMS
    bounds, index, counts = distinct(keys, run.bounds, DIMS)
    value = counts / np.repeat(np.maximum(np.diff(run.bounds), 1), np.diff(bounds)) * 10
    found = measures(run)
    step = np.minimum(found / np.array([x[1] for x in LABELLERS.values()]) * _STEPS / 2, _STEPS - 1).astype(np.int64)
    extra = DIMS // 2 + np.arange(found.shape[1]) * _STEPS + step
    at = np.repeat(bounds[1:], found.shape[1])
    return Rows(bounds + np.arange(run.docs + 1) * found.shape[1], np.insert(index, at, extra.ravel()), np.insert(value, at, 1.0))


class QualityModel(NamedTuple):
    labels: LabelModel
    scorer: Linear


def learn_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000) -> QualityModel:
    """Weigh the labellers by the votes on all documents, then fit the scorer to the posterior labels of a sample.

    The label model needs only how many documents have each pattern of votes, a few hundred numbers.
    ``sample`` bounds the documents the scorer is fitted on, for each of good and bad.
    """
    text = F.col(f"`{text_col}`")
    row = F.xxhash64(F.col(f"`{id_col}`"), text)
    voted = docs.select(row.alias("row"), text.alias("text")).transform(small_batches).mapInArrow(_votes, "row long, votes long")
    found = voted.groupBy("votes").count().toPandas()
    codes = found["votes"].to_numpy(np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    model, posterior = label_model(patterns, found["count"].to_numpy(np.float64))
    # The votes of a document are those of its text, so the sample is drawn from texts and voted on again.
    silent = patterns.min(1, initial=ABSTAIN) == ABSTAIN if len(patterns) else np.zeros(0, bool)
    known = {int(c): float(p) for c, p, s in zip(codes, posterior, silent) if not s}
    if not known:
        return QualityModel(model, Linear(np.zeros(DIMS), 4.0))
    share = _sample_shares(found, known, sample)
    chosen = docs.select(text.alias("text"), row.alias("row")).transform(small_batches).mapInArrow(partial(_chosen, known=known, share=share), "text string, good double")
    chosen = saved(chosen, "quality-sample")  # else every task would hold two Python workers, one for each step
    rows, target = training_rows(chosen, "text", ["good"], _features, NOT_SPACE)
    return QualityModel(model, fit(rows, target["good"], DIMS))


def _sample_shares(found, known: dict[int, float], sample: int) -> dict[bool, float]:
    n = {True: 0, False: 0}
    for code, count in zip(found["votes"], found["count"]):
        if code in known:
            n[known[code] >= 0.5] += int(count)
    return {side: min(1.0, sample / max(k, 1)) for side, k in n.items()}


def _chosen(batches: Iterator[pa.RecordBatch], known: dict[int, float], share: dict[bool, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Only rows whose hash may be drawn are looked at.
        draw = (batch.column(1).to_numpy() & ((1 << 30) - 1)) / (1 << 30)
        batch, draw = batch.filter(pa.array(draw < max(share.values()))), draw[draw < max(share.values())]
        if not batch.num_rows:
            continue
        base = 3 ** np.arange(len(LABELLERS))
        codes = np.concatenate([votes(run) @ base for run in runs(batch.column(0))])
        good = np.array([known.get(int(c), np.nan) for c in codes])
        keep = ~np.isnan(good) & (draw < np.where(good >= 0.5, share[True], share[False]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(good)], ["text", "good"]).filter(pa.array(keep))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability that the whole text is good, from 0 to 1.

    A column of that name is replaced. Texts without words, or null, get 0. Repeated rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.scorer)  # DIMS weights
    kept = docs.select(*(f"`{c}`" for c in docs.columns if c != "quality"))
    at = kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(at)):
                quality = np.where(np.diff(run.words) > 0, sigmoid(shared.value.margin(_features(run))), 0.0)
                own = batch.slice(run.first_doc, run.docs)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(quality)], [*batch.schema.names, "quality"])

    from pyspark.sql.types import DoubleType, StructType

    return kept.transform(small_batches).mapInArrow(score, StructType([*kept.schema.fields]).add("quality", DoubleType()))
