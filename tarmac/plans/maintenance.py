"""Incremental maintenance of saved read tables.

Instead of rebuilding from the whole history, a saved table is brought up to
date with the history rows logged after its high-water mark:

- current flights: an upsert by key (insert, replace, delete);
- turnarounds: the saved latest landing and departure tables are merged with
  the newest values of the new rows (every new row is newer than every saved
  value, so a new non-null value always wins) and paired again.

Both merges touch only the new rows plus one row per affected key, and both
are idempotent: the mark moves to the newest merged position, so a rerun
finds nothing to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import to_epoch_micros
from tarmac.operators.changelog import merge_into_snapshot
from tarmac.plans import read_side as rs
from tarmac.plans.schema import DEPARTURE, LANDING, PAIR_COLUMNS
from tarmac.sources.snapshots import SnapshotStore

SIDE_COLUMNS = ["KKN_KEY", *[c + "_AGG" for c in PAIR_COLUMNS]]


def rows_after(history: DataFrame, position: Column | int) -> DataFrame:
    return history.where(F.col("seq") > position)


def high_water(rows: DataFrame, previous: Column | int) -> Column:
    """The newest merged position: the highest new seq, else the old mark."""
    newest = rows.select(F.max("seq")).scalar()
    return F.coalesce(newest, previous if isinstance(previous, Column) else F.lit(previous))


def upsert_current(store: SnapshotStore, history: DataFrame) -> DataFrame:
    """Merge history rows above the saved mark into the saved current flights."""
    saved = store.read(rs.current_flights(history.limit(0)).schema)
    mark = store.position()
    new_rows = rows_after(history, mark)
    merged = merge_into_snapshot(saved, new_rows.select("k", "seq", "deleted", *saved.columns[2:]))
    store.write(merged.select(*saved.columns), high_water(new_rows, mark))
    return store.read(saved.schema)


def merge_side(saved: DataFrame, new_rows: DataFrame, side: str) -> DataFrame:
    """Saved newest values per aircraft for one direction, merged with new rows."""
    fresh = rs.latest_side(new_rows, side)
    joined = saved.alias("o").join(fresh.alias("n"), "KKN_KEY", "full_outer")
    return joined.select(
        "KKN_KEY", *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in SIDE_COLUMNS[1:]]
    )


def pair_sides(landings: DataFrame, departures: DataFrame) -> DataFrame:
    """Inner join of the two latest tables into turnaround rows."""
    def side(df: DataFrame, suffix: str) -> DataFrame:
        cols = [F.col("KKN_KEY").alias(f"KKN{suffix}")]
        for c in PAIR_COLUMNS:
            v = F.col(c + "_AGG")
            cols.append((to_epoch_micros(v) if c == "STT" else v).alias(c + suffix))
        return df.select(*cols)

    l_side = side(landings, "_L")
    s_side = side(departures, "_S")
    return l_side.join(s_side, l_side["KKN_L"] == s_side["KKN_S"], "inner")


def refresh_turnarounds(landing_store: SnapshotStore, departure_store: SnapshotStore,
                        pair_store: SnapshotStore, history: DataFrame) -> DataFrame:
    """Merge new history rows into the saved sides, then pair them again.

    Each side merges what lies above its own mark, so a run that stopped between two
    writes is completed by the next one.
    """
    side_schema = rs.latest_landings(history.limit(0)).schema
    for store, side in ((landing_store, LANDING), (departure_store, DEPARTURE)):
        mark = store.position()
        new_rows = rows_after(history, mark)
        store.write(merge_side(store.read(side_schema), new_rows, side), high_water(new_rows, mark))
    pairs = pair_sides(landing_store.read(side_schema), departure_store.read(side_schema))
    pair_store.write(pairs, landing_store.position())
    return pair_store.read(pairs.schema)
