WITH
-- include: history
x AS (SELECT 1)
SELECT seq, k, CASE WHEN deleted THEN 'tombstone' ELSE 'flight' END AS kind, FLA, KKN, KNR, LSK, SAA, STT FROM fl
UNION ALL SELECT seq, k, 'order', FLA, KKN, KNR, LSK, SAA, STT FROM valid
