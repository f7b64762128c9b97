WITH
-- include: history
x AS (SELECT 1)
SELECT KKN, COUNT(*) AS flights, COUNT(*) FILTER (WHERE LSK = 'L') AS landings,
  COUNT(*) FILTER (WHERE LSK = 'S') AS departures, min(STT) AS first_stt, max(STT) AS last_stt
FROM current_rows WHERE KKN IS NOT NULL GROUP BY KKN
