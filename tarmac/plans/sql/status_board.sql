WITH
-- include: history
x AS (SELECT 1)
SELECT LSK, SAA, COUNT(*) AS flights FROM current_rows GROUP BY LSK, SAA
