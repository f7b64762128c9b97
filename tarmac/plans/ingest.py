"""Ingestion of serialized flight records and orders.

Messages carry a topic, a decimal key and a JSON payload.  Each topic has its
own record schema; a message that fits is typed and appended to its log with a
new position, one that does not goes to a quarantine with the first reason it
fails.  New positions keep message order and lie above every position already
in the logs: ``base + (msg_id - first msg_id) + 1`` needs no sort or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.plans.schema import FIELDS, FLIGHT_JSON, FLIGHT_TOPIC, ORDER_JSON, ORDER_TOPIC
from tarmac.sources.conform import conform_messages, departures, with_variant

FLIGHT_MESSAGE_COLUMNS = ["msg_id", "seq", "k", "deleted", *FIELDS]
ORDER_MESSAGE_COLUMNS = ["msg_id", "k", *FIELDS]


def conform_flight_messages(messages: DataFrame) -> DataFrame:
    """Messages on the flight topic, typed, with a reason (null when they fit)."""
    return conform_messages(messages.where(F.col("topic") == FLIGHT_TOPIC), FLIGHT_JSON, tombstones=True)


def conform_order_messages(messages: DataFrame) -> DataFrame:
    """Messages on the order topic, typed; order tombstones fail."""
    return conform_messages(messages.where(F.col("topic") == ORDER_TOPIC), ORDER_JSON, tombstones=False)


def next_positions(flights: DataFrame, orders: DataFrame, messages: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries: the highest position in both logs and the first message id."""
    base = flights.select("seq").unionByName(orders.select("seq")).select(F.max("seq")).scalar()
    first = messages.select(F.min("msg_id")).scalar()
    return base, first


def new_seq(base: Column, first: Column) -> Column:
    return base + (F.col("msg_id") - first) + F.lit(1)


def accepted_flights(messages: DataFrame, base: Column, first: Column) -> DataFrame:
    ok = conform_flight_messages(messages).where(F.col("reason").isNull())
    return ok.withColumn("seq", new_seq(base, first)).select(*FLIGHT_MESSAGE_COLUMNS)


def accepted_orders(messages: DataFrame, base: Column, first: Column) -> DataFrame:
    ok = conform_order_messages(messages).where(F.col("reason").isNull())
    return ok.withColumn("seq", new_seq(base, first)).select("msg_id", "seq", "k", *FIELDS)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages neither schema accepts, with the first reason: 'topic', 'key',
    'tombstone', 'json', 'missing' or 'type'."""
    known = F.col("topic").isin(FLIGHT_TOPIC, ORDER_TOPIC)
    wrong_topic = messages.where(~known | F.col("topic").isNull()).select(
        "msg_id", "topic", F.lit("topic").alias("reason")
    )
    flights = conform_flight_messages(messages).where(F.col("reason").isNotNull()).select("msg_id", "topic", "reason")
    orders = conform_order_messages(messages).where(F.col("reason").isNotNull()).select("msg_id", "topic", "reason")
    return wrong_topic.unionByName(flights).unionByName(orders)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Per UTC day and topic, the fields in which messages depart from their record schema, and in how many.

    Only payloads that are one JSON object count; their keys don't matter.
    """
    parsed = with_variant(messages.where(F.col("topic").isin(FLIGHT_TOPIC, ORDER_TOPIC)), F.col("payload"), "record")
    objects = parsed.where(F.schema_of_variant("record").startswith("OBJECT"))
    found = F.when(F.col("topic") == FLIGHT_TOPIC, departures(F.col("record"), FLIGHT_JSON)).otherwise(departures(F.col("record"), ORDER_JSON))
    each = objects.select(F.to_date("log_ts").alias("day"), "topic", F.inline(found))
    return each.groupBy("day", "topic", "field", "json_type", "issue").agg(F.count(F.lit(1)).alias("messages"))


def new_log_rows(flights: DataFrame, orders: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted messages as flight-log and order-log rows, positioned after
    every existing record, in message order."""
    base, first = next_positions(flights, orders, messages)
    new_flights = accepted_flights(messages, base, first).select(
        "seq", "k", "deleted", F.lit(None).cast("timestamp").alias("log_ts"), *FIELDS
    )
    new_orders = accepted_orders(messages, base, first).select(
        "seq", "k", F.lit(None).cast("timestamp").alias("log_ts"), *FIELDS
    )
    return new_flights.select(*flights.columns), new_orders.select(*orders.columns)
