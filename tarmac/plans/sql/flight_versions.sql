WITH
-- include: history
-- include: versions
x AS (SELECT 1)
SELECT k, seq AS valid_from, valid_to, FLA, KKN, KNR, LSK, SAA, STT FROM versions
