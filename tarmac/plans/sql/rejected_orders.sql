SELECT seq, k, LSK, KNR,
  CASE WHEN LSK IS NOT NULL AND LSK NOT IN ('L', 'S') THEN 'lsk' ELSE 'knr' END AS reason
FROM (SELECT DISTINCT seq, k, log_ts, FLA, KKN, KNR, LSK, SAA, STT FROM flight_orders)
WHERE (LSK IS NOT NULL AND LSK NOT IN ('L', 'S')) OR KNR IS NOT NULL
