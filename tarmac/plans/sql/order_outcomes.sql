WITH
-- include: history
x AS (SELECT 1)
SELECT seq, k,
  CASE WHEN LSK IS NOT NULL AND LSK NOT IN ('L', 'S') THEN 'rejected_lsk' ELSE 'rejected_knr' END AS outcome
FROM od WHERE (LSK IS NOT NULL AND LSK NOT IN ('L', 'S')) OR KNR IS NOT NULL
UNION ALL SELECT seq, k, 'no_key' FROM valid WHERE k IS NULL
UNION ALL SELECT seq, k, outcome FROM walk
