WITH
-- include: history
-- include: changes
stays AS (
  SELECT KKN_L AS KKN, STT_S - STT_L AS stay, row_number() OVER (PARTITION BY KKN_L ORDER BY STT_S - STT_L) AS place, count(*) OVER (PARTITION BY KKN_L) AS states
  FROM changes WHERE STT_L <= STT_S
)
SELECT KKN, max(states) AS states,
  min(stay) FILTER (place * 100 >= states * 50) / 60000000.0 AS p50,
  min(stay) FILTER (place * 100 >= states * 90) / 60000000.0 AS p90,
  min(stay) FILTER (place * 100 >= states * 95) / 60000000.0 AS p95
FROM stays GROUP BY KKN
