WITH
-- include: history
x AS (SELECT 1)
SELECT seq, k, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM applied
