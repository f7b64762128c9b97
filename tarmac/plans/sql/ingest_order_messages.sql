WITH
-- include: messages
x AS (SELECT 1)
SELECT msg_id, k, FLA, KKN, KNR, LSK, SAA, STT FROM classified WHERE reason IS NULL AND topic = 'flight_orders'
