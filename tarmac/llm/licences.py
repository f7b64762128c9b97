"""Find licence notices: a paragraph classifier names the family, known wordings confirm it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.linear import Rows, calibrate, fit, sigmoid
from tarmac.llm.words import ALPHANUMERIC, LOWER, Run, lines, longer, mix, runs, small_batches, span_hashes

#: Usual wordings of notices, by licence family.
TEMPLATES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL-3.0"],
    "apache": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Released under the BSD License", "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["Released under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: LGPL-3.0"],
    "mit": ["Released under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
#: Sentences about licences that grant none of these.
UNKNOWN = ["All rights reserved", "The terms of the license are confidential", "A driving license is required", "This file is released under its own license",
           "Please read the license before use", "Licensed to the customer under a commercial agreement", "The general public is welcome",
           "This work is free software", "Version 2.0 of the report", "Copyright by the author", "The foundation published a source form"]

DIMS = 1 << 18
MAX_GRAM = 3
#: Words that are judged at once. A longer paragraph is read in windows of this size, one every ``STEP`` words,
#: as a notice would count for little among hundreds of other words.
WINDOW = 24
STEP = 8
_VARIANTS = 40


class Grams(NamedTuple):
    bounds: np.ndarray  # paragraph p has keys[bounds[p]:bounds[p + 1]]
    keys: np.ndarray


def _windows(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that cover paragraphs of the words first[p]:last[p]: each one's paragraph, first and last word."""
    count = 1 + np.maximum(-(-(last - first - WINDOW) // STEP), 0)
    paragraph = np.repeat(np.arange(len(first)), count)
    step = np.arange(len(paragraph)) - np.repeat(np.cumsum(count) - count, count)
    start = np.maximum(np.minimum(first[paragraph] + step * STEP, last[paragraph] - WINDOW), first[paragraph])
    return paragraph, start, np.minimum(start + WINDOW, last[paragraph])


def _grams(run: Run, first: np.ndarray, last: np.ndarray, active: np.ndarray | None = None) -> Grams:
    """Hashed sequences of one to ``MAX_GRAM`` words of paragraphs, which may overlap, without those not ``active``."""
    words = span_hashes(run.data, run.start, run.end, LOWER)
    grams, keys, owners = words, [], []
    for n in range(1, MAX_GRAM + 1):
        grams = words if n == 1 else longer(grams, words, n)
        key = (mix(grams + np.uint64(n)) >> np.uint64(46)).astype(np.int64)
        used = np.arange(len(key)) if active is None else np.flatnonzero(active[key])
        start = np.searchsorted(used, first)
        size = np.maximum(np.searchsorted(used, last - n + 1) - start, 0)
        at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
        keys.append(key[used[at]])
        owners.append(np.repeat(np.arange(len(first)), size))
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    found = np.unique(owners * DIMS + keys)
    return Grams(np.searchsorted(found, np.arange(len(first) + 1) * DIMS), found % DIMS)


def _rows(grams: Grams, words: np.ndarray) -> Rows:
    return Rows(grams.bounds, grams.keys, np.repeat(1 / np.sqrt(np.maximum(words, 1)), np.diff(grams.bounds)))


def _texts(texts: list[str]) -> tuple[Rows, list[set[int]]]:
    """Features of short texts, one paragraph each."""
    parts = []
    for run in runs(pa.array(texts, pa.string()), ALPHANUMERIC):
        grams = _grams(run, run.words[:-1], run.words[1:])
        parts.append((_rows(grams, np.diff(run.words)), grams))
    ends = np.cumsum([0, *(len(r.index) for r, _ in parts)])
    rows = Rows(np.concatenate([[0], *(r.bounds[1:] + e for (r, _), e in zip(parts, ends))]).astype(np.int64),
                *(np.concatenate([np.zeros(0, kind), *(getattr(r, c) for r, _ in parts)]) for c, kind in (("index", np.int64), ("value", float))))
    return rows, [set(g.keys[a:b].tolist()) for _, g in parts for a, b in zip(g.bounds, g.bounds[1:])]


class LicenceModel(NamedTuple):
    families: list[str]
    index: np.ndarray  # of each active feature its row in weights, else -1
    weights: np.ndarray  # [feature, family]
    bias: np.ndarray
    slope: np.ndarray  # calibration of each family
    offset: np.ndarray
    templates: list[tuple[int, set[int]]]  # family and features of each wording
    markers: np.ndarray  # a feature of each wording that ordinary paragraphs seldom have


def learn_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 400, seed: int = 5) -> LicenceModel:
    """Fit one logistic regression per family on varied templates, against ordinary paragraphs.

    Variants lose words and stand among words of the corpus, as in a window of a longer paragraph. ``sample`` bounds the documents, in expectation,
    whose paragraphs teach the unknown class, beside sentences that only speak of licences. A third of the
    texts is held out to turn margins into probabilities.
    """
    text = F.col(f"`{text_col}`")
    share = min(1.0, sample / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.lit("licence")), F.lit(1 << 20)) < int(share * (1 << 20)))
    paragraphs = [r[0] for r in drawn.select(F.explode(F.slice(F.split(text, "\n"), 1, 50)).alias("p")).where("length(p) between 1 and 2000").collect()]
    rng = np.random.default_rng(seed)
    fillers = " ".join(paragraphs[:2000]).split() or ["text"]

    def among(words: list[str]) -> str:
        """The words at a random place among others, in a window at most."""
        before = rng.integers(0, max(WINDOW - len(words), 0) + 1)
        after = rng.integers(0, max(WINDOW - len(words) - before, 0) + 1)
        draw = lambda n: [fillers[k] for k in rng.integers(0, len(fillers), n)]
        return " ".join([*draw(before), *words, *draw(after)])

    def stretch(text: str) -> str:
        words = text.split()
        start = rng.integers(0, max(len(words) - WINDOW, 0) + 1)
        return " ".join(words[start : start + WINDOW])

    families = sorted(TEMPLATES)
    made = [(family, among([w for w in wording.split() if rng.random() > 0.08]) if k else wording)
            for family in families for wording in TEMPLATES[family] for k in range(_VARIANTS)]
    wordings = [(families.index(f), grams) for f in families for grams in _texts(TEMPLATES[f])[1]]
    paragraphs = [stretch(p) for p in paragraphs]
    _, known = _texts(paragraphs)
    plain = [p for p, own in zip(paragraphs, known) if _overlap(own, wordings)[0] < 0.4]
    made += [("", among(sentence.split())) for sentence in UNKNOWN for _ in range(_VARIANTS // 2)] + [("", p) for p in plain]
    rows, _ = _texts([x for _, x in made])
    truth, held = np.array([x for x, _ in made]), rng.random(len(made)) < 1 / 3
    models = []
    for family in families:
        target = (truth == family).astype(float)
        model = fit(rows.take(np.flatnonzero(~held)), target[~held], DIMS, epochs=10)
        models.append((model, *calibrate(model.margin(rows.take(np.flatnonzero(held))), target[held])))
    weights = np.stack([m.weights for m, _, _ in models], 1)
    active = np.flatnonzero(np.abs(weights).max(1) > 1e-3)
    index = np.full(DIMS, -1, np.int32)
    index[active] = np.arange(len(active))
    bias, slope, offset = (np.array(x) for x in zip(*((m.bias, a, b) for m, a, b in models)))
    common = Counter(key for own in known for key in own)
    markers = np.array([min(grams, key=lambda key: (common[key], key)) for _, grams in wordings])
    return LicenceModel(families, index, weights[active], bias, slope, offset, wordings, markers)


def _overlap(own: set[int], templates: list[tuple[int, set[int]]], family: int | None = None) -> tuple[float, int]:
    """The largest share of a wording's features that a paragraph has, and that wording's family."""
    return max(((len(own & grams) / max(len(grams), 1), f) for f, grams in templates if family in (None, f)), default=(0.0, -1))


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text",
                  min_probability: float = 0.5, min_overlap: float = 0.6) -> DataFrame:
    """Paragraphs (lines with a word) that state a licence, in every whole text and anywhere in a paragraph.

    Returns the id, ``paragraph`` (its number among the text's lines with a word, from 0), ``family``,
    ``probability``, ``overlap`` (the share of the closest wording of that family found there) and
    ``confirmed`` (``overlap`` is at least ``min_overlap``). Long paragraphs are judged by their best window: a confirmed one if
    there is any, then the most probable. Paragraphs for which no family reaches
    ``min_probability``, and that have no wording in full, are of unknown class and give no row; so do null and empty texts. Repeated rows give
    repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand features and the wordings

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        active = m.index >= 0
        every = np.zeros(DIMS, bool)
        for _, grams in m.templates:
            every[list(grams)] = True
        marks = np.zeros(DIMS, bool)
        marks[m.markers] = True
        for batch in batches:
            for run in runs(batch.column(1), ALPHANUMERIC):
                found = lines(run)
                paragraph, first, last = _windows(found.first, found.last)
                grams = _grams(run, first, last, active | every)
                # A window without a word sequence of any wording can't hold a notice of a known family.
                some = np.flatnonzero(np.diff(grams.bounds) > 0)
                if not len(some):
                    continue
                rows = _rows(grams, last - first)
                used = np.where(m.index[rows.index] >= 0, rows.value, 0.0)[:, None] * m.weights[m.index[rows.index]]
                sums = np.concatenate([np.zeros((1, len(m.families))), np.cumsum(used, 0)])
                margin = sums[rows.bounds[some + 1]] - sums[rows.bounds[some]] + m.bias
                chance = sigmoid(margin * m.slope + m.offset)
                family = chance.argmax(1)
                sure = chance[np.arange(len(some)), family]
                # A whole wording counts however sure the classifier is, and can only be where its marker is.
                marked = np.concatenate([[0], np.cumsum(marks[grams.keys])])
                marked = marked[grams.bounds[some + 1]] > marked[grams.bounds[some]]
                best = {}
                for k in np.flatnonzero((sure >= min_probability) | marked):
                    w, f, c = some[k], family[k], sure[k]
                    own = set(grams.keys[grams.bounds[w] : grams.bounds[w + 1]].tolist())
                    if c >= min_probability:
                        o = _overlap(own, m.templates, f)[0]
                    else:
                        o, f = _overlap(own, m.templates)
                        c = chance[k, f]
                    if c >= min_probability or o == 1:
                        best[paragraph[w]] = max(best.get(paragraph[w], (False,)), (o >= min_overlap, c, o, f))
                doc = np.searchsorted(found.lines, list(best), "right") - 1
                hits = [(d, p - found.lines[d], m.families[f], c, o) for d, (p, (_, c, o, f)) in zip(doc, best.items())]
                d, p, f, c, o = zip(*hits) if hits else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first_doc, run.docs).take(pa.array(d, pa.int64())), pa.array(p, pa.int64()), pa.array(f, pa.string()),
                     pa.array(c, pa.float64()), pa.array(o, pa.float64()), pa.array([x >= min_overlap for x in o], pa.bool_())],
                    [id_col, "paragraph", "family", "probability", "overlap", "confirmed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).transform(small_batches).mapInArrow(
        find, f"`{id_col}` {kind}, paragraph long, family string, probability double, overlap double, confirmed boolean")
