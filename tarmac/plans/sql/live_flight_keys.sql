WITH
-- include: history
x AS (SELECT 1)
SELECT k FROM current_rows WHERE k <> 0
