WITH
-- include: history
-- include: pairs
x AS (SELECT 1)
SELECT KKN_L, KNR_L, KNR_S, (STT_S - STT_L) / 60000000.0 AS ground_minutes FROM pairs WHERE STT_L <= STT_S
