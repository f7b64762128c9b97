WITH
f AS (SELECT DISTINCT * FROM flights),
o AS (SELECT DISTINCT * FROM flight_orders)
SELECT DISTINCT 'both' AS tbl, f.seq, 'seq_shared' AS rule FROM f JOIN o ON f.seq = o.seq
UNION SELECT 'flights', seq, 'copy_differs' FROM f GROUP BY seq HAVING COUNT(*) > 1
UNION SELECT 'flight_orders', seq, 'copy_differs' FROM o GROUP BY seq HAVING COUNT(*) > 1
UNION SELECT 'flights', seq, 'tombstone_payload' FROM f WHERE deleted AND (FLA IS NOT NULL OR KKN IS NOT NULL OR KNR IS NOT NULL OR LSK IS NOT NULL OR SAA IS NOT NULL OR STT IS NOT NULL)
UNION SELECT 'flights', seq, 'missing_required' FROM f WHERE NOT deleted AND (FLA IS NULL OR KNR IS NULL OR LSK IS NULL OR SAA IS NULL OR STT IS NULL)
UNION SELECT 'flight_orders', seq, 'null_key' FROM o WHERE k IS NULL
