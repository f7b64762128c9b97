WITH
-- include: history
-- include: pairs
x AS (SELECT 1)
SELECT CAST(make_timestamp(STT_L) AS DATE) AS day,
  COUNT(*) AS pairs,
  COUNT(*) FILTER (WHERE KNR_L = KNR_S) AS self_paired,
  COUNT(*) FILTER (WHERE STT_S < STT_L) AS departs_first,
  avg(CASE WHEN STT_L <= STT_S THEN (STT_S - STT_L) / 60000000.0 END) AS mean_ground_minutes,
  max(CASE WHEN STT_L <= STT_S THEN (STT_S - STT_L) / 60000000.0 END) AS max_ground_minutes
FROM pairs GROUP BY 1
