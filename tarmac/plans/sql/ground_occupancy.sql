WITH
-- include: history
-- include: schedule
stays AS (SELECT STT_L AS a, STT_S AS b FROM schedule WHERE STT_S IS NOT NULL),
instants AS (SELECT a AS ts FROM stays UNION SELECT b FROM stays),
hours AS (SELECT DISTINCT ts // 3600000000 * 3600000000 AS h FROM instants),
-- The number on the ground can only peak at an hour's start or at an instant of change.
probes AS (SELECT h, h AS ts FROM hours UNION SELECT ts // 3600000000 * 3600000000, ts FROM instants),
arrived AS (SELECT a AS ts, count(*) AS n FROM stays GROUP BY 1),
gone AS (SELECT b AS ts, count(*) AS n FROM stays GROUP BY 1),
present AS (
  SELECT h, ts, (SELECT coalesce(sum(n), 0) FROM arrived r WHERE r.ts <= p.ts) - (SELECT coalesce(sum(n), 0) FROM gone g WHERE g.ts <= p.ts) AS n
  FROM probes p
)
SELECT make_timestamptz(h) AS hour,
  (SELECT count(*) FROM stays WHERE a >= h AND a < h + 3600000000) AS arrivals,
  (SELECT count(*) FROM stays WHERE b >= h AND b < h + 3600000000) AS departures,
  max(n) AS peak,
  (SELECT count(*) FROM stays WHERE a < h + 3600000000 AND b >= h + 3600000000) AS remaining
FROM present GROUP BY h
