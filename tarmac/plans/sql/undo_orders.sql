WITH faulty AS (SELECT * FROM flight_orders WHERE log_ts >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND log_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'),
kept AS (SELECT * FROM flight_orders WHERE NOT (log_ts >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND log_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00')),
before AS (
  WITH
-- include: history
  x AS (SELECT 1) SELECT * FROM history
),
after AS (
  WITH
-- include: history flight_orders->kept
  x AS (SELECT 1) SELECT * FROM current_rows
),
concerned AS (SELECT DISTINCT k FROM faulty WHERE (LSK IS NULL OR LSK IN ('L', 'S')) AND KNR IS NULL),
old AS (SELECT * FROM before WHERE k IN (SELECT k FROM concerned) QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1)
SELECT (SELECT max(seq) FROM (SELECT seq FROM flights UNION ALL SELECT seq FROM flight_orders)) + old.seq
    - (SELECT min(seq) FROM before WHERE k IN (SELECT k FROM concerned)) + 1 AS seq,
  k, a.FLA, a.KKN, a.KNR, a.LSK, a.SAA, a.STT
FROM after a JOIN old USING (k)
WHERE old.deleted OR (a.FLA, a.KKN, a.KNR, a.LSK, a.SAA, a.STT) IS DISTINCT FROM (old.FLA, old.KKN, old.KNR, old.LSK, old.SAA, old.STT)
