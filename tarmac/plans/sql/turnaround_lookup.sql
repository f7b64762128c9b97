WITH
-- include: history
-- include: pairs
x AS (SELECT 1)
SELECT STT_L, STT_S FROM pairs WHERE KKN_L = 69999001
