WITH
-- include: history
x AS (SELECT 1)
SELECT * FROM current_rows
