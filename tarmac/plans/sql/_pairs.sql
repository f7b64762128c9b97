-- Shared CTEs: latest landing and departure per aircraft over fed rows, and their pairing.
land AS (
  SELECT KKN AS KKN_KEY,
    arg_max(FLA, CASE WHEN FLA IS NOT NULL THEN seq END) AS FLA_AGG,
    arg_max(KNR, CASE WHEN KNR IS NOT NULL THEN seq END) AS KNR_AGG,
    arg_max(LSK, CASE WHEN LSK IS NOT NULL THEN seq END) AS LSK_AGG,
    arg_max(SAA, CASE WHEN SAA IS NOT NULL THEN seq END) AS SAA_AGG,
    arg_max(STT, CASE WHEN STT IS NOT NULL THEN seq END) AS STT_AGG
  FROM fed WHERE LSK = 'L' GROUP BY KKN
),
dep AS (
  SELECT KKN AS KKN_KEY,
    arg_max(FLA, CASE WHEN FLA IS NOT NULL THEN seq END) AS FLA_AGG,
    arg_max(KNR, CASE WHEN KNR IS NOT NULL THEN seq END) AS KNR_AGG,
    arg_max(LSK, CASE WHEN LSK IS NOT NULL THEN seq END) AS LSK_AGG,
    arg_max(SAA, CASE WHEN SAA IS NOT NULL THEN seq END) AS SAA_AGG,
    arg_max(STT, CASE WHEN STT IS NOT NULL THEN seq END) AS STT_AGG
  FROM fed WHERE LSK = 'S' GROUP BY KKN
),
pairs AS (
  SELECT l.KKN_KEY AS KKN_L, l.FLA_AGG AS FLA_L, l.KNR_AGG AS KNR_L, l.LSK_AGG AS LSK_L, l.SAA_AGG AS SAA_L,
         epoch_us(l.STT_AGG) AS STT_L,
         d.KKN_KEY AS KKN_S, d.FLA_AGG AS FLA_S, d.KNR_AGG AS KNR_S, d.LSK_AGG AS LSK_S, d.SAA_AGG AS SAA_S,
         epoch_us(d.STT_AGG) AS STT_S
  FROM land l JOIN dep d ON l.KKN_KEY = d.KKN_KEY
),
