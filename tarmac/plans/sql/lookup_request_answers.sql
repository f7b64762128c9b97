WITH
-- include: history
-- include: pairs
x AS (SELECT 1)
SELECT r.request_id, r.KKN, p.KKN_L IS NOT NULL AS found, p.STT_L, p.STT_S
FROM lookup_requests r LEFT JOIN pairs p ON r.KKN = p.KKN_L
