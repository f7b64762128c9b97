WITH
-- include: history
-- include: changes
x AS (SELECT 1)
SELECT * FROM changes
