SELECT seq, k, deleted, log_ts, FLA, KKN, KNR, LSK, SAA, STT FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM flights)
) WHERE rn = 1
