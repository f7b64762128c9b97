WITH
-- include: messages
base AS (SELECT max(seq) AS b FROM (SELECT seq FROM flights UNION ALL SELECT seq FROM flight_orders)),
first AS (SELECT min(msg_id) AS f FROM flight_messages),
sent AS (
  SELECT c.topic, c.msg_id, (SELECT b FROM base) + (c.msg_id - (SELECT f FROM first)) + 1 AS seq, c.k, c.payload IS NULL AS deleted,
    r.log_ts, c.FLA, c.KKN, c.KNR, c.LSK, c.SAA, c.STT
  FROM classified c JOIN flight_messages r USING (msg_id) WHERE c.reason IS NULL
),
ext_flights AS (
  SELECT seq, k, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM flights
  UNION ALL
  SELECT seq, k, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM sent WHERE topic = 'flights'
),
ext_orders AS (
  SELECT seq, k, log_ts, FLA, KKN, KNR, LSK, SAA, STT FROM flight_orders
  UNION ALL
  SELECT seq, k, log_ts, FLA, KKN, KNR, LSK, SAA, STT FROM sent WHERE topic = 'flight_orders'
),
-- include: history flights->ext_flights flight_orders->ext_orders
origins AS (
  SELECT DISTINCT 'flights' AS source, seq AS source_id, seq, log_ts FROM flights
  UNION ALL
  SELECT DISTINCT 'flight_orders', seq, seq, log_ts FROM flight_orders
  UNION ALL
  SELECT 'flight_messages', msg_id, seq, log_ts FROM sent
)
SELECT source, source_id, seq, k, deleted, log_ts, FLA, KKN, KNR, LSK, SAA, STT
FROM history JOIN origins USING (seq)
