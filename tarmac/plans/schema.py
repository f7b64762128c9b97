"""Record schemas of the flight logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from tarmac.operators.validate import domain_rule, unset_rule
from tarmac.sources.conform import JsonField

# Payload fields of a flight record, in schema order.
FIELDS = ["FLA", "KKN", "KNR", "LSK", "SAA", "STT"]
# The flight id: orders may not change it.
IMMUTABLE = ["KNR"]
MUTABLE = [c for c in FIELDS if c not in IMMUTABLE]
# Fields a live flight must carry (the aircraft is optional).
REQUIRED = ["FLA", "KNR", "LSK", "SAA", "STT"]
# Direction codes: L landing, S departure.
LANDING, DEPARTURE = "L", "S"
DIRECTIONS = [LANDING, DEPARTURE]
# Flights with this flight id are deleted by the first order that reaches them.
RESERVED_KNR = 0
# Reserved record key, skipped when sampling live flights.
RESERVED_KEY = 0
# Columns of the turnaround table besides the aircraft key.
PAIR_COLUMNS = ["FLA", "KNR", "LSK", "SAA", "STT"]

_PAYLOAD = [
    StructField("FLA", StringType()),
    StructField("KKN", LongType()),
    StructField("KNR", LongType()),
    StructField("LSK", StringType()),
    StructField("SAA", StringType()),
    StructField("STT", TimestampType()),
]

FLIGHT_LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("k", LongType()),
        StructField("deleted", BooleanType()),
        StructField("log_ts", TimestampType()),
        *_PAYLOAD,
    ]
)

ORDER_LOG_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("k", LongType()), StructField("log_ts", TimestampType()), *_PAYLOAD]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("log_ts", TimestampType()),
        StructField("topic", StringType()),
        StructField("msg_key", StringType()),
        StructField("payload", StringType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("requested_ts", TimestampType()), StructField("KKN", LongType())]
)

HISTORY_COLUMNS = ["seq", "k", "deleted", *FIELDS]
HISTORY_SCHEMA = StructType([FLIGHT_LOG_SCHEMA[c] for c in HISTORY_COLUMNS])

# Topics of serialized messages.
FLIGHT_TOPIC = "flights"
ORDER_TOPIC = "flight_orders"

FLIGHT_JSON = [
    JsonField("FLA", "string", True),
    JsonField("KKN", "integer", False),
    JsonField("KNR", "integer", True),
    JsonField("LSK", "string", True),
    JsonField("SAA", "string", True),
    JsonField("STT", "epoch_micros", True),
]
ORDER_JSON = [JsonField(f.name, f.kind, False) for f in FLIGHT_JSON]

def order_rules():
    """Order validation: the direction is null or exactly L or S ('lsk'); the
    flight id is unset ('knr').  Checked in this order."""
    return [("lsk", domain_rule("LSK", DIRECTIONS)), ("knr", unset_rule("KNR"))]


def reserved_flight(state) -> Column:
    """The record in force is a reserved flight: the first order deletes it."""
    return state("KNR") == F.lit(RESERVED_KNR)
