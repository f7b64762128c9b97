WITH
-- include: messages
base AS (SELECT max(seq) AS b FROM (SELECT seq FROM flights UNION ALL SELECT seq FROM flight_orders)),
first AS (SELECT min(msg_id) AS f FROM flight_messages)
SELECT msg_id, (SELECT b FROM base) + (msg_id - (SELECT f FROM first)) + 1 AS seq, k, payload IS NULL AS deleted,
  FLA, KKN, KNR, LSK, SAA, STT
FROM classified WHERE reason IS NULL AND topic = 'flights'
