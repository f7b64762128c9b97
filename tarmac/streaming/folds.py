"""Folding a log batch by batch with the scans that fold it whole.

What the fold has come to per key is a saved table.  A micro-batch takes the
records of its own keys from it, puts each in front of the key's new rows and
runs the batch scan over both.  The work stays in the JVM, and a busy key is
split like in a batch job.  A batch reads only what earlier batches saved and
overwrites its own folders, so a retried batch does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tarmac.operators.patch import APPLIED, DELETE_ON_CONTACT, RECORD, patch_walk
from tarmac.plans import read_side as rs
from tarmac.plans.schema import FIELDS, HISTORY_COLUMNS, HISTORY_SCHEMA, IMMUTABLE, reserved_flight

# Marks the rows that stand for earlier batches.
EARLIER = "earlier"


class KeyedState:
    """Per key: its last position ``seq``, and the record in force there.

    In the state of the patch fold, ``deleted`` is null for a key that has met orders but
    no record yet.  ``within`` names columns that tell several records of a key apart.  A batch
    saves the keys it met, in folders by key bucket, so that a batch of few keys
    opens few of them.  Every ``whole_every``-th batch saves all keys, and later
    ones read nothing older; folders before it can be removed at any time.
    """

    def __init__(self, path: str, schema: StructType = HISTORY_SCHEMA, key: str = "k", within: Sequence[str] = (),
                 buckets: int = 16, whole_every: int = 10):
        self.path = path
        self.schema = schema
        self.key = key
        self.within = list(within)
        self.buckets = buckets
        self.whole_every = whole_every

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _saved(self, like: DataFrame, batch_id: int) -> DataFrame:
        """All rows that the state of ``batch_id`` rests on, several per key."""
        spark = like.sparkSession
        schema = StructType([*self.schema.fields, StructField("bucket", IntegerType())])
        whole = max(0, (batch_id - 1) // self.whole_every * self.whole_every)
        folders = [f"{self.path}/batch_id={i}" for i in range(whole, batch_id)]
        return spark.read.schema(schema).option("basePath", self.path).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def _newest(self, saved: DataFrame) -> DataFrame:
        rest = [c for c in self.schema.names if c not in (self.key, *self.within)]
        newest = saved.groupBy(self.key, *self.within).agg(F.max_by(F.struct(*rest), "seq").alias("r"))
        return newest.select(self.key, *self.within, "r.*").select(*self.schema.names)

    def before(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """The state that a batch with these rows starts from; keys new to the fold have none."""
        touched = [r.bucket for r in rows.select(self._bucket().alias("bucket")).distinct().collect()]
        saved = self._saved(rows, batch_id).where(F.col("bucket").isin(touched))
        return self._newest(saved.join(rows.select(self.key).distinct(), self.key, "left_semi"))

    def save(self, batch_id: int, reached: DataFrame) -> None:
        """Save what the keys of a batch have come to."""
        if batch_id and batch_id % self.whole_every == 0:
            reached = self._newest(self._saved(reached, batch_id).select(*self.schema.names).unionByName(reached))
        placed = reached.select(*self.schema.names, self._bucket().alias("bucket")).hint("rebalance", F.col("bucket"))
        placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch_id={batch_id}")


def placed(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of a batch with ``late``: whether they stand at or below their key's last position."""
    last = before.select("k", F.col("seq").alias("__last"))
    return rows.join(last, "k", "left").withColumn("late", F.coalesce(F.col("seq") <= F.col("__last"), F.lit(False))).drop("__last")


def skipped(rows: DataFrame) -> DataFrame:
    """Per key, how many ``placed`` rows a fold leaves out: late ones, and repeats within the batch."""
    copies = rows.groupBy("k", "seq").agg((F.count(F.lit(1)) - F.when(F.first("late"), 0).otherwise(1)).alias("n"))
    return copies.groupBy("k").agg(F.sum("n").alias("skipped")).where("skipped > 0")


def fold_orders(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Fold ``placed`` rows of the merged change log onto the state before them.

    The walk of ``patch_walk`` over records and orders, with ``earlier`` true on the rows of the state itself.
    """
    fresh = rows.where(~F.col("late")).withColumn(EARLIER, F.lit(False))
    records = fresh.where(F.col("kind") != "order").withColumn("deleted", F.col("kind") == "tombstone")
    columns = [*HISTORY_COLUMNS, EARLIER]
    in_force = before.where(F.col("deleted").isNotNull()).withColumn(EARLIER, F.lit(True))
    return patch_walk(in_force.select(columns).unionByName(records.select(columns)), fresh.where(F.col("kind") == "order"),
                      FIELDS, IMMUTABLE, reserved_flight, include_records=True, carry=[EARLIER])


def reached(walked: DataFrame) -> DataFrame:
    """The state after a walk: each key's last position with the newest record or version."""
    version = F.when(F.col("outcome").isin(RECORD, APPLIED, DELETE_ON_CONTACT), F.col("seq"))
    return walked.groupBy("k").agg(F.max("seq").alias("seq"), F.max_by(F.struct("deleted", *FIELDS), version).alias("r")).select(
        "seq", "k", "r.deleted", *(f"r.{c}" for c in FIELDS))


def change_feed(rows: DataFrame, before: DataFrame) -> DataFrame:
    """The change feed of ``placed`` history rows, each key's first compared with the state before the batch."""
    fresh = rows.where(~F.col("late")).dropDuplicates(["seq"]).withColumn(EARLIER, F.lit(False))
    columns = [*HISTORY_COLUMNS, EARLIER]
    both = before.withColumn(EARLIER, F.lit(True)).select(columns).unionByName(fresh.select(columns))
    return rs.flight_cdc_feed(both, carry=[EARLIER]).where(~F.col(EARLIER)).drop(EARLIER)
