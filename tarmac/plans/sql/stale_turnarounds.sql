WITH
-- include: history
-- include: pairs
f AS (
  SELECT KKN_L, KNR_L, KNR_S,
    EXISTS (SELECT 1 FROM current_rows c WHERE c.KNR = p.KNR_L) AS landing_current,
    EXISTS (SELECT 1 FROM current_rows c WHERE c.KNR = p.KNR_S) AS departure_current
  FROM pairs p
)
SELECT * FROM f WHERE NOT landing_current OR NOT departure_current
