"""The tree of common beginnings, against one built in a dictionary."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tarmac.llm import prefixes
from tarmac.llm.jobs import shared_beginnings

SCHEMA = "conv_id long, turns array<struct<turn: long, role: string, text: string>>, `a.b` string, depth long"


def made_conversations(seed, n, copies):
    """Invented chats over few texts, with many equal ones and odd ones among them."""
    rng = random.Random(seed)
    texts = ["", "hello there", "one  two\tthree", "Été 日本", None]
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(texts))
    chats = [[turn() for _ in range(rng.randrange(6))] for _ in range(n)]
    chats += [[("user", "copied turn"), ("assistant", "copied reply")] for _ in range(copies)]
    chats += [None, [], [("user", "long")] * 300, [("user", ""), ("", "user")], [("u", "ser")], [("us", "er")]]
    ids = rng.sample(range(-50, 10 * len(chats)), len(chats))
    return list(zip(ids, chats)) + [(ids[0], chats[0])]


def expected(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for key, chat in rows:
        path = tuple((r or "", t or "") for r, t in chat or [])
        for d in range(len(path) + 1):
            members[path[:d]].append(key)
        ends[path].append(key)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    total = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below = [total[c] for c in children[path]]
        total[path] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[path]) - 1) * words)
    sha = lambda keys: hashlib.sha256(",".join(map(str, sorted(keys))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *total[p], sha(ends[p])) for p, m in members.items())


@pytest.mark.parametrize("seed, n, copies, shard", [(1, 300, 0, 100_000), (2, 200, 400, 10), (3, 40, 0, 1)])
def test_tree_of_conversations(spark, monkeypatch, seed, n, copies, shard):
    monkeypatch.setattr(prefixes, "SHARD", shard)  # small shards part many times within copies
    rows = made_conversations(seed, n, copies)
    turns = lambda chat: None if chat is None else [(k, *t) for k, t in enumerate(chat)]
    df = spark.createDataFrame([*((k, turns(c), "x", 1) for k, c in rows), (None, turns([("user", "nobody")]), "x", 1)], SCHEMA)
    assert sorted(map(tuple, shared_beginnings(df.repartition(4)).collect())) == expected(rows)


def test_empty_table(spark):
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
