WITH
-- include: history
x AS (SELECT 1)
SELECT seq, k, log_ts, FLA, KKN, KNR, LSK, SAA, STT FROM valid
