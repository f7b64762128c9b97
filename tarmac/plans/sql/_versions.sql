-- Shared CTEs over the history: versions of each flight with their validity.
marked AS (
  SELECT *, LAG(seq) OVER w IS NULL OR (deleted, FLA, KKN, KNR, LSK, SAA, STT)
      IS DISTINCT FROM (LAG(deleted) OVER w, LAG(FLA) OVER w, LAG(KKN) OVER w, LAG(KNR) OVER w, LAG(LSK) OVER w, LAG(SAA) OVER w, LAG(STT) OVER w) AS starts
  FROM history WINDOW w AS (PARTITION BY k ORDER BY seq)
),
versions AS (
  SELECT * FROM (SELECT *, LEAD(seq) OVER (PARTITION BY k ORDER BY seq) AS valid_to FROM marked WHERE starts) WHERE NOT deleted
),
