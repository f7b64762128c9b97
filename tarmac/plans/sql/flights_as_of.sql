WITH
-- include: history
pos AS (SELECT max(seq) AS p FROM flights WHERE log_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'),
cut AS (SELECT * FROM history WHERE seq <= (SELECT p FROM pos))
SELECT seq, k, FLA, KKN, KNR, LSK, SAA, STT FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM cut
) WHERE rn = 1 AND NOT deleted
