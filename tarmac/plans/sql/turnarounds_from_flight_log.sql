WITH
fed AS (SELECT DISTINCT seq, k, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM flights WHERE NOT deleted AND KKN IS NOT NULL),
-- include: pairs
x AS (SELECT 1)
SELECT * FROM pairs
