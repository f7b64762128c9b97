"""Quality rules on repetition: characters inside repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.words import LEADING, Run, lines, longer, mix, per_doc, runs, small_batches, span_hashes

#: Largest share of a text's word characters that may lie in n-grams seen earlier in it.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for lines equal to an earlier line.
MAX_LINE_SHARE = 0.30
MIN_WORDS = 20
#: Windows of this many words decide which words count as repeated.
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count repetition in every whole text and judge it.

    Returns one row per input row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in 8-word windows that occur twice or more), ``dup_line_share`` and ``dup_ngram_shares``
    (word characters in repeated lines and n-grams, by n), ``base_failed`` and ``kept``.

    A null or empty text has no words, so it fails. Repeated rows and ids are judged one by one;
    other columns are ignored. An empty table gives an empty result.
    """
    lengths = ", ".join(f"n{n}: double" for n in MAX_NGRAM_SHARE)
    schema = ", ".join(
        [f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}", *(f"{c} long" for c in _COUNTS),
         "dup_line_share double", f"dup_ngram_shares struct<{lengths}>", "base_failed boolean", "kept boolean"]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                yield _judge(run, batch.column(0).slice(run.first_doc, run.docs), id_col)

    return docs.select(id_col, text_col).transform(small_batches).mapInArrow(judge, schema)


def _judge(run: Run, ids: pa.Array, id_col: str) -> pa.RecordBatch:
    chars = np.concatenate([[0], np.cumsum(LEADING[run.data])])
    word_chars = chars[run.end] - chars[run.start]
    total = per_doc(word_chars, run.words)
    n_words = np.diff(run.words)
    dup_lines, line_chars = _repeated_lines(run, word_chars)
    repeat_words, gram_chars = _repeated_grams(run, word_chars)
    share = lambda part: part / np.maximum(total, 1)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    grams = {n: share(gram_chars[i]) for i, n in enumerate(MAX_NGRAM_SHARE)}
    kept = ~base_failed & (share(line_chars) <= MAX_LINE_SHARE)
    for n, most in MAX_NGRAM_SHARE.items():
        kept &= grams[n] <= most
    counts = [n_words, total, per_doc(_SYMBOLS[run.data], run.bounds), dup_lines, repeat_words]
    columns = [
        ids, *(pa.array(c.astype(np.int64)) for c in counts), pa.array(share(line_chars)),
        pa.StructArray.from_arrays([pa.array(g) for g in grams.values()], [f"n{n}" for n in grams]),
        pa.array(base_failed), pa.array(kept),
    ]
    return pa.RecordBatch.from_arrays(columns, [id_col, *_COUNTS, "dup_line_share", "dup_ngram_shares", "base_failed", "kept"])


def _seen_before(keys: np.ndarray) -> np.ndarray | None:
    """Marks of keys equal to an earlier one, or None if all differ."""
    ordered = np.sort(keys)
    if len(keys) < 2 or not (ordered[1:] == ordered[:-1]).any():
        return None
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(keys), bool)
    seen[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return seen


def _repeated_lines(run: Run, word_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines equal to an earlier one, and the word characters in them."""
    found = lines(run)
    hashes = span_hashes(run.data, found.start, found.end)
    sums = np.concatenate([[0], np.cumsum(word_chars)])
    count, size = np.zeros(run.docs, np.int64), np.zeros(run.docs, np.int64)
    for d in np.flatnonzero(np.diff(found.lines) > 1):
        own = slice(found.lines[d], found.lines[d + 1])
        if (seen := _seen_before(hashes[own])) is not None:
            count[d] = seen.sum()
            size[d] = (sums[found.last[own]] - sums[found.first[own]])[seen].sum()
    return count, size


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks of the words inside n-word windows at ``starts`` (marks, one per window)."""
    edges = np.zeros(size + 1, np.int32)
    edges[: len(starts)] += starts
    edges[n : n + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def _repeated_grams(run: Run, word_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: words in repeated windows, and per n the word characters in n-grams seen earlier."""
    words = span_hashes(run.data, run.start, run.end)
    shortest, longest = min(*MAX_NGRAM_SHARE, REPEAT_WINDOW), max(*MAX_NGRAM_SHARE, REPEAT_WINDOW)
    grams, by_n = words, {}
    for n in range(2, longest + 1):
        grams = longer(grams, words, n)
        by_n[n] = grams
    repeat_words = np.zeros(run.docs, np.int64)
    gram_chars = np.zeros((len(MAX_NGRAM_SHARE), run.docs), np.int64)
    rows = {n: i for i, n in enumerate(MAX_NGRAM_SHARE)}
    for d in np.flatnonzero(np.diff(run.words) > shortest):
        first, last = run.words[d], run.words[d + 1]
        for n in range(shortest, longest + 1):
            own = mix(by_n[n][first : max(first, last - n + 1)])
            if (seen := _seen_before(own)) is None:
                break  # no longer n-gram can repeat either
            if n in rows:
                gram_chars[rows[n], d] = word_chars[first:last][_covered(seen, n, last - first)].sum()
            if n == REPEAT_WINDOW:
                repeat_words[d] = _covered(np.isin(own, own[seen]), n, last - first).sum()
    return repeat_words, gram_chars
