"""Texts with their middle put last, against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest

from tarmac.llm.infill import fill_in_middle, restore_text
from tarmac.llm.offsets import Array, Bitmap, OffsetSet, Runs

# Made-up texts, odd ones among them.
TEXTS = ["Hello there, World 42!", "Été à la plage — 日本語 text", "", None, "x", "a <S> inside", "<P", "no\nlines\r\nat  all", "S>", "𝔘nicode 👍🏽 end",
         "word " * 30_000, "é" * 70_000, "<<<>>>", "plain"]


def expected(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_their_way_back(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "kept", k) for k in range(150)] + [(3, TEXTS[0], None, 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, n long")
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "a.b", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("back", restore_text(made.output, made.form)).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, None)], "doc_id long, text string")
    assert {(r.text, r.n) for r in fill_in_middle(docs).collect()} == {("one two", 3), (None, 0)}
    assert fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("kind, members", [
    (Array, sorted(random.Random(1).sample(range(1 << 16), 3000))),
    (Bitmap, sorted(random.Random(2).sample(range(1 << 16), 30_000))),
    (Runs, [*range(100, 9000), *range(20_000, 60_000)]),
])
def test_every_kind_of_container_finds_its_members(kind, members):
    offsets = np.array([*members, *(m + (5 << 16) for m in members)])
    edges = OffsetSet(offsets)
    assert all(isinstance(c, kind) for c in edges._containers) and len(edges) == len(offsets)
    for k in [0, 1, len(members) - 1, len(members), len(offsets) - 1, *range(0, len(offsets), 997)]:
        assert edges.select(k) == offsets[k]
    with pytest.raises(IndexError):
        edges.select(len(offsets))
