WITH
-- include: history
-- include: pairs
x AS (SELECT 1)
SELECT * FROM dep
