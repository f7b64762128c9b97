"""Sparse linear models: features are hashed in tasks, small bounded samples are fitted in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.words import Run, runs, small_batches


_LEAST_STEPS = 400


class Rows(NamedTuple):
    """Sparse rows: row r holds index[bounds[r]:bounds[r + 1]] with the values beside them."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> Rows:
        size = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1][rows] - bounds[:-1], size)
        return Rows(bounds, self.index[at], self.value[at])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.index] * self.value, dtype=np.float64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


class Linear(NamedTuple):
    weights: np.ndarray
    bias: float

    def margin(self, rows: Rows) -> np.ndarray:
        return rows.dot(self.weights) + self.bias


def associated(rows: Rows, target: np.ndarray, dims: int, least: float, least_rows: int = 3) -> Rows:
    """Rows without the features that are no more frequent in one class than chance explains.

    ``least`` is in standard errors of the difference between the classes' shares; for features of value 1.
    """
    n, up = len(target), target.sum()
    if not 0 < up < n:
        return rows
    own = np.repeat(target, np.diff(rows.bounds))
    found, inside = np.bincount(rows.index, minlength=dims), np.bincount(rows.index, own, dims)
    share = found / n
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / up + 1 / (n - up)))
    keep = ((found >= least_rows) & (np.abs(inside / up - (found - inside) / (n - up)) >= least * error))[rows.index]
    return Rows(np.concatenate([[0], np.cumsum(keep)])[rows.bounds], rows.index[keep], rows.value[keep])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(rows: Rows, target: np.ndarray, dims: int, loss: str = "logistic", epochs: int = 12,
        rate: float = 0.5, l2: float = 1e-6, batch: int = 64, seed: int = 0) -> Linear:
    """AdaGrad on ``logistic`` loss (targets 0 to 1) or ``hinge`` loss (a linear support vector machine).

    Few rows are gone through more often than ``epochs``, until ``_LEAST_STEPS`` steps are made.
    """
    epochs = max(epochs, -(-_LEAST_STEPS * batch // max(len(rows), 1)) if len(rows) else 0)
    weights, bias = np.zeros(dims), 0.0
    grown, grown_bias = np.full(dims, 1e-8), 1e-8
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = rows.take(order[at : at + batch])
            wanted = target[order[at : at + batch]]
            margin = part.dot(weights) + bias
            if loss == "hinge":
                sign = 2 * wanted - 1
                slope = np.where(sign * margin < 1, -sign, 0.0)
            else:
                slope = sigmoid(margin) - wanted
            used, where = np.unique(part.index, return_inverse=True)
            step = np.bincount(where, part.value * np.repeat(slope, np.diff(part.bounds)), len(used)) / len(wanted)
            step += l2 * weights[used]
            grown[used] += step * step
            weights[used] -= rate * step / np.sqrt(grown[used])
            grown_bias += slope.mean() ** 2
            bias -= rate * slope.mean() / np.sqrt(grown_bias)
    return Linear(weights, bias)


def calibrate(margin: np.ndarray, target: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins of rows not used in fitting into probabilities (Platt scaling)."""
    up = target.sum()
    smooth = np.where(target > 0.5, (up + 1) / (up + 2), 1 / (len(target) - up + 2))
    x = np.stack([margin, np.ones_like(margin)], 1)
    params = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ params)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        params = params - np.clip(np.linalg.solve(curve, x.T @ (p - smooth)), -2, 2)
    return float(params[0]), float(params[1])


def training_rows(docs: DataFrame, text: str, labels: list[str], features: Callable[[Run], Rows],
                  word: np.ndarray) -> tuple[Rows, dict[str, np.ndarray]]:
    """Hash the whole texts of a bounded table in its tasks and bring features and labels to the driver."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0), word):
                rows = features(run)
                cut = lambda x, kind: pa.array([x[a:b].astype(kind).tobytes() for a, b in zip(rows.bounds, rows.bounds[1:])], pa.binary())
                own = [c.slice(run.first_doc, run.docs) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([cut(rows.index, np.int32), cut(rows.value, np.float32), *own],
                                                 ["_index", "_value", *labels])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in labels]
    found = docs.select(text, *labels).transform(small_batches).mapInArrow(hashed, ", ".join(["_index binary", "_value binary", *kinds])).toPandas()
    index = [np.frombuffer(x, np.int32) for x in found["_index"]]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in index])]).astype(np.int64)
    value = [np.frombuffer(x, np.float32) for x in found["_value"]]
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return Rows(bounds, join(index, np.int32), join(value, np.float32)), {c: found[c].to_numpy() for c in labels}


def distinct(keys: np.ndarray, bounds: np.ndarray, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row its distinct keys (below ``dims``) and how often each occurs: bounds, keys, counts."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, counts = np.unique(row * dims + keys, return_counts=True)
    return np.searchsorted(found, np.arange(len(bounds)) * dims), found % dims, counts


def sample_per_class(rows: DataFrame, label: str, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label``, picked by a hash of ``key``, so that reruns agree.

    Rows without a label are left out. All rows of a value that has no more than ``most`` stay.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*(F.lit(x) for value, n in counts.items() for x in (value, min(1.0, most / n))))
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(F.coalesce(draw, F.lit(0.0)) < share[F.col(label)])
