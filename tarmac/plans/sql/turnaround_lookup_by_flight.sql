WITH
-- include: history
-- include: pairs
x AS (SELECT 1)
SELECT KKN_L, KNR_L, KNR_S, STT_L, STT_S FROM pairs WHERE KNR_L = 999999999937 OR KNR_S = 999999999937
