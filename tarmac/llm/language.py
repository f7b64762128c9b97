"""Language identification in two steps: family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.linear import Linear, Rows, distinct, fit, sigmoid, training_rows
from tarmac.llm.words import LOWER, NOT_SPACE, Run, runs, small_batches

#: Closely related languages by family. A language not named here is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
}
UNDETERMINED = "und"
DIMS = 1 << 18


class LanguageModel(NamedTuple):
    families: dict[str, list[str]]  # learned languages by family
    family: dict[str, Linear]  # one against the rest; empty if there is one family
    pairs: dict[tuple[str, str], Linear]  # positive margin: the first language


def _trigrams(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of the lower-cased texts, and the bounds of each document's."""
    data = LOWER[run.data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(run.docs + 1, np.int64)
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    # Sequences that start in the last two bytes of a text reach into the next one; they are too few to matter
    # in long texts, but would make short texts depend on their neighbours.
    inside = np.ones(len(codes), bool)
    for back in (1, 2):
        at = run.bounds[1:] - back
        inside[at[(at >= 0) & (at < len(codes))]] = False
    bounds = np.concatenate([[0], np.cumsum(inside)])[np.minimum(run.bounds, len(codes))]
    return ((codes[inside] * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int64), bounds


def _features(run: Run) -> Rows:
    keys, bounds = _trigrams(run)
    size = np.maximum(np.diff(bounds), 1)
    bounds, index, counts = distinct(keys, bounds, DIMS)
    return Rows(bounds, index, counts / np.repeat(size, np.diff(bounds)) * 30)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    families: dict[str, list[str]] = FAMILIES) -> LanguageModel:
    """Fit the models on a bounded table of labelled documents.

    Families are told apart one against the rest by logistic regression. Within a family, each pair
    of languages gets its own linear support vector machine. Rows without text or language are left out.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows, labels = training_rows(known, text_col, [lang_col], _features, NOT_SPACE)
    lang = labels[lang_col].astype(str)
    of = {x: name for name, members in families.items() for x in members}
    learned: dict[str, list[str]] = {}
    for x in sorted(set(lang)):
        learned.setdefault(of.get(x, x), []).append(x)
    family = np.array([of.get(x, x) for x in lang])
    first = {name: fit(rows, (family == name).astype(float), DIMS) for name in learned} if len(learned) > 1 else {}
    pairs = {}
    for members in learned.values():
        for a, b in combinations(members, 2):
            at = np.flatnonzero((lang == a) | (lang == b))
            pairs[a, b] = fit(rows.take(at), (lang[at] == a).astype(float), DIMS, loss="hinge")
    return LanguageModel(learned, first, pairs)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: the id, ``lang_pred``, ``family`` and ``score`` (0 to 1).

    The score is the family's share of the family probabilities times the winner's mean pairwise
    probability. A text that is null or has no letter gets ``und``, no family and score 0; so does every
    text if the model learned no language. Ties go to the language first in alphabetical order.
    Repeated rows are predicted one by one, other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # DIMS weights for each family and pair

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                own = batch.slice(run.first_doc, run.docs)
                keys, bounds = _trigrams(run)
                lettered = own.column(2).to_numpy(zero_copy_only=False).astype(bool)
                names, family, score = _predict(shared.value, keys, bounds, lettered)
                yield pa.RecordBatch.from_arrays([own.column(0), pa.array(names, pa.string()), pa.array(family, pa.string()),
                                                  pa.array(score)], [id_col, "lang_pred", "family", "score"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, family string, score double"
    return docs.select(id_col, text_col, lettered.alias("_lettered")).transform(small_batches).mapInArrow(predict, schema)


def _predict(model: LanguageModel, keys: np.ndarray, bounds: np.ndarray, lettered: np.ndarray):
    docs = len(bounds) - 1
    names, family = np.full(docs, UNDETERMINED, object), np.full(docs, None, object)
    score = np.zeros(docs)
    if not model.families:
        return names, family, score
    size = np.diff(bounds)
    margin = lambda m, rows: rows.dot(m.weights) * 30 / np.maximum(np.diff(rows.bounds), 1) + m.bias
    every = Rows(bounds, keys, np.ones(1, np.float32))
    order = list(model.families)
    chance = np.stack([sigmoid(margin(model.family[x], every)) for x in order], 1) if model.family else np.ones((docs, 1))
    best = chance.argmax(1)
    sure = chance[np.arange(docs), best] / np.maximum(chance.sum(1), 1e-12)
    for k, name in enumerate(order):
        at = np.flatnonzero(lettered & (best == k))
        if not len(at):
            continue
        members = model.families[name]
        inside = np.repeat(lettered & (best == k), size)
        part = Rows(np.concatenate([[0], np.cumsum(size[at])]), keys[inside], np.ones(1, np.float32))
        wins, strength = np.zeros((len(at), len(members))), np.zeros((len(at), len(members)))
        for (i, a), (j, b) in combinations(enumerate(members), 2):
            p = sigmoid(2 * margin(model.pairs[a, b], part))
            wins[:, i] += p >= 0.5
            wins[:, j] += p < 0.5
            strength[:, i] += p
            strength[:, j] += 1 - p
        won = (wins * len(members) + strength).argmax(1)
        names[at] = np.array(members, object)[won]
        family[at] = name
        score[at] = sure[at] * (strength[np.arange(len(at)), won] / (len(members) - 1) if len(members) > 1 else 1)
    return names, family, np.clip(score, 0, 1)
