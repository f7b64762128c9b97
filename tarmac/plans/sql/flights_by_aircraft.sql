WITH
-- include: history
x AS (SELECT 1)
SELECT seq, KKN, k, FLA, KNR, LSK, SAA, STT FROM history WHERE NOT deleted
