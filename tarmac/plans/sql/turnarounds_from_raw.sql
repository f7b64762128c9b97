WITH
-- include: messages
base AS (SELECT max(seq) AS b FROM (SELECT seq FROM flights UNION ALL SELECT seq FROM flight_orders)),
first AS (SELECT min(msg_id) AS f FROM flight_messages),
ext_flights AS (
  SELECT seq, k, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM flights
  UNION ALL
  SELECT (SELECT b FROM base) + (msg_id - (SELECT f FROM first)) + 1, k, payload IS NULL, FLA, KKN, KNR, LSK, SAA, STT
  FROM classified WHERE reason IS NULL AND topic = 'flights'
),
ext_orders AS (
  SELECT seq, k, log_ts, FLA, KKN, KNR, LSK, SAA, STT FROM flight_orders
  UNION ALL
  SELECT (SELECT b FROM base) + (msg_id - (SELECT f FROM first)) + 1, k, NULL::TIMESTAMPTZ, FLA, KKN, KNR, LSK, SAA, STT
  FROM classified WHERE reason IS NULL AND topic = 'flight_orders'
),
-- include: history flights->ext_flights flight_orders->ext_orders
-- include: pairs
x AS (SELECT 1)
SELECT * FROM pairs
