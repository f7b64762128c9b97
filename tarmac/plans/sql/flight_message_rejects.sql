WITH
-- include: messages
x AS (SELECT 1)
SELECT msg_id, topic, reason FROM classified WHERE reason IS NOT NULL
