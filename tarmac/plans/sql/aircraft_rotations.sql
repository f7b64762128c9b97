WITH
-- include: history
r AS (
  SELECT seq, KKN, KNR, LSK, STT,
    LAG(seq) OVER w AS prev_seq, LAG(KNR) OVER w AS prev_KNR, LAG(LSK) OVER w AS prev_LSK, LAG(STT) OVER w AS prev_STT
  FROM fed WINDOW w AS (PARTITION BY KKN ORDER BY seq)
)
SELECT seq, KKN, KNR, LSK, STT, prev_seq, prev_KNR, prev_LSK, prev_STT,
  (epoch_us(STT) - epoch_us(prev_STT)) / 60000000.0 AS gap_minutes
FROM r
