WITH
-- include: history
last AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM history)
SELECT k, seq AS deleted_seq, CASE WHEN seq IN (SELECT seq FROM applied) THEN 'order' ELSE 'log' END AS cause
FROM last WHERE rn = 1 AND deleted
