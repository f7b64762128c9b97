"""Reference SQL for the queries, as DuckDB statements over the tables
registered as views under their names.

Each ``NAME.sql`` file states what query ``NAME`` returns, written
independently of the Spark plan (for example, the patch fold as an epoch
window instead of a split scan), and serves as a test of it.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = expand(entry.read_text())
    return out


def expand(text: str) -> str:
    """Inline shared building blocks: a line ``-- include: NAME`` is replaced
    by the text of ``_NAME.sql`` (a list of CTEs ending with a comma).  Words
    after the name, ``old->new``, rename the relations the block reads."""
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            name, *renames = line[len("-- include: "):].split()
            block = load("_" + name).rstrip()
            for rename in renames:
                old, new = rename.split("->")
                block = re.sub(rf"\b(FROM|JOIN) {re.escape(old)}\b", rf"\1 {new}", block)
            lines.append(block)
        else:
            lines.append(line)
    return "\n".join(lines)
