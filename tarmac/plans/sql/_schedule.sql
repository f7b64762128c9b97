-- Shared CTE over the current flights: each landing with its onward departure.
ordered AS (
  SELECT KKN, k, LSK, epoch_us(STT) AS ts,
    LEAD(LSK) OVER w AS next_lsk, LEAD(k) OVER w AS next_k, LEAD(epoch_us(STT)) OVER w AS next_ts
  FROM current_rows WHERE KKN IS NOT NULL AND STT IS NOT NULL AND LSK IN ('L', 'S')
  WINDOW w AS (PARTITION BY KKN ORDER BY STT, LSK, k)
),
schedule AS (
  SELECT KKN, k AS k_L, ts AS STT_L, CASE WHEN next_lsk = 'S' THEN next_k END AS k_S, CASE WHEN next_lsk = 'S' THEN next_ts END AS STT_S
  FROM ordered WHERE LSK = 'L'
),
