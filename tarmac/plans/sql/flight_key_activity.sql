WITH
-- include: history
oc AS (
  SELECT seq, k, CASE WHEN (LSK IS NOT NULL AND LSK NOT IN ('L', 'S')) OR KNR IS NOT NULL THEN 'rejected' END AS outcome FROM od
  WHERE (LSK IS NOT NULL AND LSK NOT IN ('L', 'S')) OR KNR IS NOT NULL
  UNION ALL SELECT seq, k, outcome FROM walk
),
keys AS (SELECT k FROM fl WHERE k IS NOT NULL UNION SELECT k FROM od WHERE k IS NOT NULL),
fr AS (SELECT k, COUNT(*) FILTER (WHERE NOT deleted) AS flight_records, COUNT(*) FILTER (WHERE deleted) AS tombstones FROM fl GROUP BY k),
orr AS (SELECT k, COUNT(*) AS orders FROM od GROUP BY k),
ap AS (SELECT k, COUNT(*) AS applied FROM walk WHERE outcome IN ('applied', 'sentinel_delete') GROUP BY k),
hs AS (SELECT k, max(seq) AS last_seq FROM history GROUP BY k)
SELECT keys.k, coalesce(flight_records, 0) AS flight_records, coalesce(tombstones, 0) AS tombstones,
  coalesce(orders, 0) AS orders, coalesce(applied, 0) AS applied, last_seq,
  keys.k IN (SELECT k FROM current_rows) AS live
FROM keys LEFT JOIN fr USING (k) LEFT JOIN orr USING (k) LEFT JOIN ap USING (k) LEFT JOIN hs USING (k)
