WITH
-- include: history
p2 AS (SELECT max(seq) AS p FROM flights WHERE log_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'),
p1 AS (SELECT max(seq) AS p FROM flights WHERE log_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'),
a AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM history WHERE seq <= (SELECT p FROM p1)) WHERE rn = 1 AND NOT deleted),
b AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM history WHERE seq <= (SELECT p FROM p2)) WHERE rn = 1 AND NOT deleted),
j AS (
  SELECT coalesce(a.k, b.k) AS k, a.seq AS seq_before, b.seq AS seq_after,
    CASE WHEN a.k IS NULL THEN 'added' WHEN b.k IS NULL THEN 'removed'
         WHEN a.FLA IS DISTINCT FROM b.FLA OR a.KKN IS DISTINCT FROM b.KKN OR a.KNR IS DISTINCT FROM b.KNR
           OR a.LSK IS DISTINCT FROM b.LSK OR a.SAA IS DISTINCT FROM b.SAA OR a.STT IS DISTINCT FROM b.STT THEN 'updated'
    END AS change
  FROM a FULL OUTER JOIN b ON a.k = b.k
)
SELECT k, change, seq_before, seq_after FROM j WHERE change IS NOT NULL
