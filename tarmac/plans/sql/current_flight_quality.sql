WITH
-- include: history
x AS (SELECT 1)
SELECT k, 'no_aircraft' AS issue FROM current_rows WHERE KKN IS NULL
UNION ALL SELECT k, 'bad_direction' FROM current_rows WHERE LSK IS NULL OR LSK NOT IN ('L', 'S')
UNION ALL SELECT k, 'sentinel' FROM current_rows WHERE KNR = 0 AND k <> 0
UNION ALL SELECT k, 'knr_mismatch' FROM current_rows WHERE KNR <> k AND KNR <> 0
