"""Conforming serialized messages: exact JSON types, exact names, first reason."""

from tarmac.plans import ingest
from tarmac.plans.schema import MESSAGE_SCHEMA

# Made-up messages for the test, one per rule.
GOOD = '{"FLA": "PAX", "KKN": 7, "KNR": 12, "LSK": "L", "SAA": "SCH", "STT": 1772450586863956}'
MESSAGES = [
    (1, "flights", "12", GOOD),
    (2, "flights", " 12\t", GOOD),                                       # padded key is fine
    (3, "Flights", "12", GOOD),                                         # topic case
    (4, "flights", "12x", GOOD),                                        # key not digits
    (5, "flights", "99999999999999999999", GOOD),                       # key overflows
    (6, "flights", "12", None),                                         # flight tombstone
    (7, "flight_orders", "12", None),                                   # order tombstone
    (8, "flights", "12", '{"FLA": "PAX", "KNR": 12'),                   # truncated
    (9, "flights", "12", '["not", "an", "object"]'),
    (10, "flights", "12", '{"fla": "PAX", "knr": 12, "lsk": "L", "saa": "S", "stt": 1}'),  # lower-case names
    (11, "flights", "12", GOOD.replace('"STT": 1772450586863956', '"STT": "2026-03-09T15:15:00Z"')),
    (12, "flights", "12", GOOD.replace('"KKN": 7', '"KKN": 7.5')),
    (13, "flights", "12", GOOD.replace('"KKN": 7, ', '')),              # aircraft optional
    (14, "flight_orders", "12", '{"SAA": "DEP", "GATE": "B1"}'),        # extra field ignored
    (15, "flight_orders", "12", '{"KNR": "12"}'),                       # string id
    (16, "flight_orders", "12", '{}'),
    (17, "flights", None, GOOD),
    (19, "flights", "12", GOOD + " trailing"),
    (20, "flights", "12", GOOD + GOOD),
    (21, "flights", "12", GOOD + "," + GOOD),
    (22, "flights", "12", GOOD + "]"),
    (24, "flights", "12", GOOD + ',"end of message"'),
    (25, "flights", "12", GOOD + ',"end of message"] junk'),
    (26, "flights", "12", GOOD + "]}"),
    (23, "flights", "12", " " + GOOD + "\n"),                            # white space around it is fine
    (18, "flights", "12", GOOD.replace('"SAA": "SCH"', '"SAA": null')),  # required null
]


def test_reasons_and_typed_rows(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, ts, t, k, p) for i, t, k, p in MESSAGES], MESSAGE_SCHEMA)
    reasons = {r.msg_id: r.reason for r in ingest.message_rejects(df).collect()}
    assert reasons == {3: "topic", 4: "key", 5: "key", 7: "tombstone", 8: "json", 9: "json", 10: "missing",
                       11: "type", 12: "type", 15: "type", 17: "key", 18: "missing", 19: "json", 20: "json", 21: "json", 22: "json",
                       24: "json", 25: "json", 26: "json"}
    flights = {r.msg_id: r for r in ingest.conform_flight_messages(df).where("reason IS NULL").collect()}
    assert set(flights) == {1, 2, 6, 13, 23}
    assert flights[1].k == 12 and flights[1].KNR == 12 and flights[1].KKN == 7 and not flights[1].deleted
    assert flights[6].deleted and flights[6].FLA is None
    assert flights[13].KKN is None
    orders = {r.msg_id: r for r in ingest.conform_order_messages(df).where("reason IS NULL").collect()}
    assert set(orders) == {14, 16}
    assert orders[14].SAA == "DEP" and orders[16].LSK is None


def test_payloads_are_parsed_once(spark, tmp_path):
    df = spark.createDataFrame([], MESSAGE_SCHEMA)
    df.write.parquet(str(tmp_path / "messages"))
    stored = spark.read.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "messages"))
    accepted = ingest.conform_flight_messages(stored).where("reason IS NULL")
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1


def test_conform_columns_fits_rows_by_name(spark):
    from tarmac.plans.schema import FLIGHT_LOG_SCHEMA, REQUIRED
    from tarmac.sources.conform import conform_columns

    # Made-up typed rows: one complete, one missing a required field, one with an extra column.
    df = spark.createDataFrame(
        [(1, 5, False, "PAX", "12", "L", "SCH", "x"), (2, 6, False, None, "13", "S", "SCH", "y")],
        "seq long, k long, deleted boolean, FLA string, KNR string, LSK string, SAA string, GATE string",
    )
    out = conform_columns(df, FLIGHT_LOG_SCHEMA, [c for c in REQUIRED if c != "STT"]).collect()
    assert [r.reason for r in out] == [None, "missing"]
    assert out[0].KNR == 12 and out[0].KKN is None and "GATE" not in out[0].asDict()
