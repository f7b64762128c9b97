WITH
-- include: history
p AS (
  SELECT h.*,
    LAG(deleted) OVER w AS p_deleted, LAG(seq) OVER w AS p_seq,
    LAG(FLA) OVER w AS p_fla, LAG(KKN) OVER w AS p_kkn, LAG(KNR) OVER w AS p_knr,
    LAG(LSK) OVER w AS p_lsk, LAG(SAA) OVER w AS p_saa, LAG(STT) OVER w AS p_stt
  FROM history h WINDOW w AS (PARTITION BY k ORDER BY seq)
),
o AS (
  SELECT *, CASE
    WHEN NOT deleted AND p_seq IS NOT NULL AND NOT p_deleted THEN 'update'
    WHEN NOT deleted THEN 'insert'
    WHEN p_seq IS NOT NULL AND NOT p_deleted THEN 'delete'
    ELSE 'redelete' END AS op
  FROM p
)
SELECT k, seq, op,
  CASE WHEN op = 'update' THEN list_filter([
    CASE WHEN FLA IS DISTINCT FROM p_fla THEN 'FLA' END,
    CASE WHEN KKN IS DISTINCT FROM p_kkn THEN 'KKN' END,
    CASE WHEN KNR IS DISTINCT FROM p_knr THEN 'KNR' END,
    CASE WHEN LSK IS DISTINCT FROM p_lsk THEN 'LSK' END,
    CASE WHEN SAA IS DISTINCT FROM p_saa THEN 'SAA' END,
    CASE WHEN STT IS DISTINCT FROM p_stt THEN 'STT' END], lambda x: x IS NOT NULL)
  ELSE []::VARCHAR[] END AS changed
FROM o
