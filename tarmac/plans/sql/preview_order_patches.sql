WITH
-- include: history
snap AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM fl) WHERE rn = 1 AND NOT deleted)
SELECT o.seq, o.k, coalesce(s.KNR = 0, FALSE) AS deleted,
  CASE WHEN s.KNR = 0 THEN NULL ELSE coalesce(o.FLA, s.FLA) END AS FLA,
  CASE WHEN s.KNR = 0 THEN NULL ELSE coalesce(o.KKN, s.KKN) END AS KKN,
  CASE WHEN s.KNR = 0 THEN NULL ELSE s.KNR END AS KNR,
  CASE WHEN s.KNR = 0 THEN NULL ELSE coalesce(o.LSK, s.LSK) END AS LSK,
  CASE WHEN s.KNR = 0 THEN NULL ELSE coalesce(o.SAA, s.SAA) END AS SAA,
  CASE WHEN s.KNR = 0 THEN NULL ELSE coalesce(o.STT, s.STT) END AS STT
FROM valid o JOIN snap s ON o.k = s.k
