"""The flight log as three jobs share it: a load, an ingest of messages and the patch job.

Each appends its own rows.  The patch job reads what the other two wrote and
adds the flight versions that orders lead to; the read side reads all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.operators.changelog import distinct_records
from tarmac.operators.patch import emitted
from tarmac.plans import ingest
from tarmac.plans import write_side as ws
from tarmac.plans.schema import FIELDS, FLIGHT_LOG_SCHEMA
from tarmac.sources.shared_log import SharedLog

# The record each row came from: the table it stands in, and its id there.
ORIGIN = ["source", "source_id"]
SHARED_SCHEMA = StructType([StructField("source", StringType()), StructField("source_id", LongType()), *FLIGHT_LOG_SCHEMA.fields])
LOAD, INGEST, PATCH = "load", "ingest", "patch"


def _from(rows: DataFrame, source: str, id_col: str) -> DataFrame:
    return rows.withColumns({"source": F.lit(source), "source_id": F.col(id_col)})


def load_flights(log: SharedLog, flights: DataFrame, run: str = "all") -> None:
    """Append stored flight records, copies once."""
    log.write(_from(distinct_records(flights), "flights", "seq"), LOAD, run)


def ingest_messages(log: SharedLog, messages: DataFrame, base: Column, first: Column, run: str = "all") -> None:
    """Append the flight records that messages carry, at new positions (see ``ingest.new_seq``)."""
    fit = ingest.conform_flight_messages(messages).where(F.col("reason").isNull())
    log.write(_from(fit.withColumn("seq", ingest.new_seq(base, first)), "flight_messages", "msg_id"), INGEST, run)


def patch_flights(log: SharedLog, orders: DataFrame, messages: DataFrame, base: Column, first: Column, run: str = "all") -> None:
    """Append what valid orders, stored or sent as messages, make of the flights in the log."""
    fit = ingest.conform_order_messages(messages).where(F.col("reason").isNull())
    sent = _from(fit.withColumn("seq", ingest.new_seq(base, first)), "flight_messages", "msg_id")
    columns = ["seq", "k", "log_ts", *FIELDS, *ORIGIN]
    every = _from(orders, "flight_orders", "seq").select(*columns).unionByName(sent.select(*columns))
    carry = ["log_ts", *ORIGIN]
    walk = ws.order_walk(log.read([LOAD, INGEST]), every, carry=carry)
    log.write(emitted(walk, fields=[*FIELDS, *carry]), PATCH, run)
