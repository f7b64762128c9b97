WITH
-- include: history
-- include: schedule
x AS (SELECT 1)
SELECT *, (STT_S - STT_L) / 60000000.0 AS ground_minutes FROM schedule
