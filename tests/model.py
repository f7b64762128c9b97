"""A sequential dictionary model of the fold and the read views, used as the
brute-force answer for random logs."""

from __future__ import annotations

FIELDS = ["FLA", "KKN", "KNR", "LSK", "SAA", "STT"]


def valid(order: dict) -> bool:
    return (order["LSK"] is None or order["LSK"] in ("L", "S")) and order["KNR"] is None


def fold(flights: list[dict], orders: list[dict]):
    """Walk each key in position order with a dictionary of states."""
    events = {}
    for f in flights:
        events.setdefault(f["seq"], ("rec", f))
    for o in orders:
        events.setdefault(o["seq"], ("ord", o))
    state, touched = {}, {}
    emitted, outcomes = [], {}
    for seq in sorted(events):
        kind, row = events[seq]
        if kind == "rec":
            state[row["k"]] = None if row["deleted"] else {c: row[c] for c in FIELDS}
            state.setdefault(("seen", row["k"]), True)
            touched[row["k"]] = False
            continue
        if not valid(row):
            outcomes[seq] = "rejected_lsk" if row["LSK"] is not None and row["LSK"] not in ("L", "S") else "rejected_knr"
            continue
        k = row["k"]
        if k is None:
            outcomes[seq] = "no_key"
            continue
        if ("seen", k) not in state:
            outcomes[seq] = "no_flight"
            continue
        cur = state[k]
        if cur is None:
            outcomes[seq] = "deleted"
            continue
        if cur["KNR"] == 0:
            outcomes[seq] = "sentinel_delete"
            state[k] = None
            emitted.append({"seq": seq, "k": k, "deleted": True, **{c: None for c in FIELDS}})
            continue
        new = dict(cur)
        for c in FIELDS:
            if c != "KNR" and row[c] is not None:
                new[c] = row[c]
        state[k] = new
        outcomes[seq] = "applied"
        emitted.append({"seq": seq, "k": k, "deleted": False, **new})
    return emitted, outcomes


def history(flights: list[dict], orders: list[dict]) -> list[dict]:
    emitted, _ = fold(flights, orders)
    seen, out = set(), []
    for f in flights:
        if f["seq"] not in seen:
            seen.add(f["seq"])
            out.append({c: f[c] for c in ["seq", "k", "deleted", *FIELDS]})
    return out + emitted


def pairs(hist: list[dict]) -> dict:
    """Per aircraft: the newest non-null value of each column per side."""
    sides = {}
    for r in sorted(hist, key=lambda r: r["seq"]):
        if r["deleted"] or r["KKN"] is None or r["LSK"] not in ("L", "S"):
            continue
        side = sides.setdefault(r["KKN"], {}).setdefault(r["LSK"], {})
        for c in ["FLA", "KNR", "LSK", "SAA", "STT"]:
            if r[c] is not None:
                side[c] = r[c]
    return {kkn: s for kkn, s in sides.items() if "L" in s and "S" in s}


def cdc(hist: list[dict]) -> dict:
    out, prev = {}, {}
    for r in sorted(hist, key=lambda r: r["seq"]):
        p = prev.get(r["k"])
        live_before = p is not None and not p["deleted"]
        if not r["deleted"]:
            op = "update" if live_before else "insert"
        else:
            op = "delete" if live_before else "redelete"
        changed = [c for c in FIELDS if r[c] != p[c]] if op == "update" else []
        out[r["seq"]] = (r["k"], op, changed)
        prev[r["k"]] = r
    return out
