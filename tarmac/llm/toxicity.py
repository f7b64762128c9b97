"""Toxicity categories predicted one after another by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructType

from tarmac.llm.linear import Linear, Rows, associated, distinct, fit, sigmoid, training_rows
from tarmac.llm.words import ALPHANUMERIC, LOWER, Run, runs, small_batches, span_hashes

DIMS = 1 << 20
#: Standard errors by which a feature must tell the classes apart to be used.
_LEAST_LIFT = 4
_PREFIXES = (4, 6)  # bytes; inflected and compounded forms share them


def _features(run: Run) -> Rows:
    """Which words and word beginnings a text has, hashed."""
    ends = [run.end, *(np.minimum(run.end, run.start + n) for n in _PREFIXES)]
    keys = np.stack([span_hashes(run.data, run.start, end, LOWER) + np.uint64(k) for k, end in enumerate(ends)], 1)
    keys = (keys.ravel() >> np.uint64(44)).astype(np.int64)
    bounds, index, _ = distinct(keys, run.words * len(ends), DIMS)
    return Rows(bounds, index, np.ones(len(index), np.float32))


class ChainModel(NamedTuple):
    categories: list[str]
    links: list[Linear]  # the last weights of each link are those of the earlier categories' probabilities


def _joined(rows: Rows, earlier: list[np.ndarray]) -> Rows:
    """Rows with the probabilities of the earlier categories as further features."""
    k = len(earlier)
    if not k:
        return rows
    at = np.repeat(rows.bounds[1:], k)
    return Rows(rows.bounds + np.arange(len(rows) + 1) * k, np.insert(rows.index, at, np.tile(DIMS + np.arange(k), len(rows))),
                np.insert(rows.value, at, np.stack(earlier, 1).ravel()))


def learn_toxicity(labelled: DataFrame, categories: list[str], text_col: str = "text", folds: int = 3) -> ChainModel:
    """Fit a chain over a bounded table of texts with one 0/1 column per category, in the order of ``categories``.

    A later link sees what the earlier ones predict. While it is fitted, these predictions come from models
    that did not see the text (``folds``), so that it learns to trust them as far as they deserve. Rows
    without text or with a null label are left out; without any row the chain finds nothing toxic.
    """
    known = labelled.where(F.col(f"`{text_col}`").isNotNull()).dropna(subset=categories)
    rows, labels = training_rows(known, text_col, categories, _features, ALPHANUMERIC)
    fold = np.random.default_rng(1).integers(0, folds, len(rows))
    size = DIMS + len(categories)

    def train(at: np.ndarray, y: np.ndarray) -> Linear:
        chosen = associated(rows.take(at), y[at], DIMS, _LEAST_LIFT)
        return fit(_joined(chosen, [p[at] for p in earlier]), y[at], size, rate=0.1, epochs=8, l2=1e-4)

    links, earlier = [], []
    for name in categories:
        if not len(rows):
            links.append(Linear(np.zeros(size), -4.0))
            continue
        target = labels[name].astype(float)
        links.append(train(np.arange(len(rows)), target))
        if name != categories[-1]:
            unseen = np.zeros(len(rows))
            for k in range(folds):
                inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                unseen[outside] = sigmoid(train(inside, target).margin(_joined(rows, earlier).take(outside)))
            earlier.append(unseen)
    return ChainModel(list(categories), links)


def predict_toxicity(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with the probability of each category, predicted from the whole text in the chain's order.

    Texts without words, or null, get 0 for each. Repeated rows are predicted one by one, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # DIMS weights for each category

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1), ALPHANUMERIC):
                rows, found = _features(run), []
                for link in shared.value.links:
                    margin = link.margin(rows) + sum(p * link.weights[DIMS + k] for k, p in enumerate(found))
                    found.append(sigmoid(margin))
                some = np.diff(run.words) > 0
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.first_doc, run.docs), *(pa.array(p * some) for p in found)],
                                                 [id_col, *shared.value.categories])

    schema = StructType([docs.schema[id_col]])
    for name in model.categories:
        schema = schema.add(name, DoubleType())
    return docs.select(id_col, text_col).transform(small_batches).mapInArrow(predict, schema)
