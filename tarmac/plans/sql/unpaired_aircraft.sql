WITH
-- include: history
-- include: pairs
x AS (SELECT 1)
SELECT KKN_KEY AS KKN, 'L' AS side, KNR_AGG AS KNR, STT_AGG AS STT FROM land WHERE KKN_KEY NOT IN (SELECT KKN_KEY FROM dep)
UNION ALL
SELECT KKN_KEY, 'S', KNR_AGG, STT_AGG FROM dep WHERE KKN_KEY NOT IN (SELECT KKN_KEY FROM land)
