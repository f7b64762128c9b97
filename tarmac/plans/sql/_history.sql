-- Shared CTEs: distinct logs, valid orders, the patch walk as an epoch window,
-- and the flight history.  An epoch is the run of rows after one stored record.
fl AS (SELECT DISTINCT seq, k, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM flights),
od AS (SELECT DISTINCT seq, k, log_ts, FLA, KKN, KNR, LSK, SAA, STT FROM flight_orders),
valid AS (SELECT * FROM od WHERE (LSK IS NULL OR LSK IN ('L', 'S')) AND KNR IS NULL),
u AS (
  SELECT k, seq, TRUE AS is_rec, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM fl
  UNION ALL
  SELECT k, seq, FALSE, NULL, FLA, KKN, KNR, LSK, SAA, STT FROM valid WHERE k IS NOT NULL
),
e AS (
  SELECT *, SUM(CASE WHEN is_rec THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY seq ROWS UNBOUNDED PRECEDING) AS epoch
  FROM u
),
s AS (
  SELECT *,
    FIRST_VALUE(deleted) OVER we AS rec_deleted,
    FIRST_VALUE(KNR) OVER we AS rec_knr,
    ROW_NUMBER() OVER we - 1 AS pos,
    LAST_VALUE(FLA IGNORE NULLS) OVER we AS f_fla,
    LAST_VALUE(KKN IGNORE NULLS) OVER we AS f_kkn,
    LAST_VALUE(LSK IGNORE NULLS) OVER we AS f_lsk,
    LAST_VALUE(SAA IGNORE NULLS) OVER we AS f_saa,
    LAST_VALUE(STT IGNORE NULLS) OVER we AS f_stt
  FROM e
  WINDOW we AS (PARTITION BY k, epoch ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
walk AS (
  SELECT seq, k, f_fla, f_kkn, rec_knr, f_lsk, f_saa, f_stt,
    CASE WHEN epoch = 0 THEN 'no_flight'
         WHEN rec_deleted THEN 'deleted'
         WHEN rec_knr = 0 AND pos = 1 THEN 'sentinel_delete'
         WHEN rec_knr = 0 THEN 'deleted'
         ELSE 'applied' END AS outcome
  FROM s WHERE NOT is_rec
),
applied AS (
  SELECT seq, k, outcome = 'sentinel_delete' AS deleted,
    CASE WHEN outcome = 'applied' THEN f_fla END AS FLA,
    CASE WHEN outcome = 'applied' THEN f_kkn END AS KKN,
    CASE WHEN outcome = 'applied' THEN rec_knr END AS KNR,
    CASE WHEN outcome = 'applied' THEN f_lsk END AS LSK,
    CASE WHEN outcome = 'applied' THEN f_saa END AS SAA,
    CASE WHEN outcome = 'applied' THEN f_stt END AS STT
  FROM walk WHERE outcome IN ('applied', 'sentinel_delete')
),
history AS (
  SELECT seq, k, deleted, FLA, KKN, KNR, LSK, SAA, STT FROM fl
  UNION ALL
  SELECT * FROM applied
),
current_rows AS (
  SELECT seq, k, FLA, KKN, KNR, LSK, SAA, STT FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM history
  ) WHERE rn = 1 AND NOT deleted
),
fed AS (SELECT * FROM history WHERE NOT deleted AND KKN IS NOT NULL),
