WITH
-- include: history
-- include: pairs
f AS (
  SELECT KKN_L, KNR_L, KNR_S, STT_L, STT_S,
    coalesce(KNR_L = KNR_S, FALSE) AS self_paired, coalesce(STT_S < STT_L, FALSE) AS departs_first
  FROM pairs
)
SELECT * FROM f WHERE self_paired OR departs_first
