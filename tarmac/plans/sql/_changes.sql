-- Shared CTEs over fed rows: the pair of an aircraft after each of them.
f2 AS (SELECT * FROM fed WHERE LSK IN ('L', 'S')),
r AS (
  SELECT seq, KKN,
    max(CASE WHEN LSK = 'L' THEN seq END) OVER w AS has_l,
    max(CASE WHEN LSK = 'S' THEN seq END) OVER w AS has_s,
    last_value(CASE WHEN LSK = 'L' THEN FLA END IGNORE NULLS) OVER w AS FLA_L,
    last_value(CASE WHEN LSK = 'L' THEN KNR END IGNORE NULLS) OVER w AS KNR_L,
    last_value(CASE WHEN LSK = 'L' THEN LSK END IGNORE NULLS) OVER w AS LSK_L,
    last_value(CASE WHEN LSK = 'L' THEN SAA END IGNORE NULLS) OVER w AS SAA_L,
    last_value(CASE WHEN LSK = 'L' THEN STT END IGNORE NULLS) OVER w AS STT_L,
    last_value(CASE WHEN LSK = 'S' THEN FLA END IGNORE NULLS) OVER w AS FLA_S,
    last_value(CASE WHEN LSK = 'S' THEN KNR END IGNORE NULLS) OVER w AS KNR_S,
    last_value(CASE WHEN LSK = 'S' THEN LSK END IGNORE NULLS) OVER w AS LSK_S,
    last_value(CASE WHEN LSK = 'S' THEN SAA END IGNORE NULLS) OVER w AS SAA_S,
    last_value(CASE WHEN LSK = 'S' THEN STT END IGNORE NULLS) OVER w AS STT_S
  FROM f2 WINDOW w AS (PARTITION BY KKN ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changes AS (
  SELECT seq, KKN AS KKN_L, FLA_L, KNR_L, LSK_L, SAA_L, epoch_us(STT_L) AS STT_L,
    KKN AS KKN_S, FLA_S, KNR_S, LSK_S, SAA_S, epoch_us(STT_S) AS STT_S
  FROM r WHERE has_l IS NOT NULL AND has_s IS NOT NULL
),
