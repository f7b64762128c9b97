WITH begins AS (SELECT k, min(seq) AS start, arg_min(deleted, seq) AS dead FROM flights GROUP BY k),
-- Early orders move to fractions of a position right after their flight's first record.
moved AS (
  SELECT CASE WHEN o.seq < b.start AND NOT b.dead
      THEN b.start::DECIMAL(28, 6) + dense_rank() OVER (PARTITION BY o.k, o.seq < b.start ORDER BY o.seq)::DECIMAL(9, 0) * 0.000001
      ELSE o.seq::DECIMAL(28, 6) END::DECIMAL(28, 6) AS seq,
    o.k, o.log_ts, o.FLA, o.KKN, o.KNR, o.LSK, o.SAA, o.STT
  FROM flight_orders o LEFT JOIN begins b ON o.k = b.k
),
before AS (
  WITH
-- include: history
  x AS (SELECT 1) SELECT * FROM history
),
after AS (
  WITH
-- include: history flight_orders->moved
  x AS (SELECT 1) SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1
),
concerned AS (
  SELECT DISTINCT o.k FROM flight_orders o JOIN begins b ON o.k = b.k
  WHERE o.seq < b.start AND NOT b.dead AND (LSK IS NULL OR LSK IN ('L', 'S')) AND KNR IS NULL
),
old AS (SELECT * FROM before WHERE k IN (SELECT k FROM concerned) QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1)
SELECT (SELECT max(seq) FROM (SELECT seq FROM flights UNION ALL SELECT seq FROM flight_orders)) + old.seq
    - (SELECT min(seq) FROM before WHERE k IN (SELECT k FROM concerned)) + 1 AS seq,
  k, a.deleted, a.FLA, a.KKN, a.KNR, a.LSK, a.SAA, a.STT
FROM after a JOIN old USING (k)
WHERE (a.deleted, a.FLA, a.KKN, a.KNR, a.LSK, a.SAA, a.STT) IS DISTINCT FROM (old.deleted, old.FLA, old.KKN, old.KNR, old.LSK, old.SAA, old.STT)
