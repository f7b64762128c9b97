WITH o AS (SELECT DISTINCT seq, k FROM flight_orders WHERE k IS NOT NULL),
c AS (SELECT k, COUNT(*) AS orders FROM o GROUP BY k)
SELECT k, orders, orders / (SELECT COUNT(*) FROM o) AS share FROM c ORDER BY orders DESC, k ASC LIMIT 20
