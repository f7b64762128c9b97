WITH
-- include: history
cut_fed AS (SELECT * FROM fed WHERE seq <= (SELECT max(seq) FROM flights WHERE log_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00')),
-- include: pairs fed->cut_fed
x AS (SELECT 1)
SELECT * FROM pairs
