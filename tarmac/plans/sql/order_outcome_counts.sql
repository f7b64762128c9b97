WITH
-- include: history
o AS (
  SELECT seq, CASE WHEN LSK IS NOT NULL AND LSK NOT IN ('L', 'S') THEN 'rejected_lsk' ELSE 'rejected_knr' END AS outcome
  FROM od WHERE (LSK IS NOT NULL AND LSK NOT IN ('L', 'S')) OR KNR IS NOT NULL
  UNION ALL SELECT seq, 'no_key' FROM valid WHERE k IS NULL
  UNION ALL SELECT seq, outcome FROM walk
)
SELECT outcome, COUNT(*) AS orders FROM o GROUP BY outcome
