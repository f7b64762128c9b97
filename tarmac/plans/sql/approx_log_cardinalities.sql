SELECT 'flight_keys' AS measure, COUNT(DISTINCT k)::DOUBLE AS value FROM flights
UNION ALL SELECT 'order_keys', COUNT(DISTINCT k)::DOUBLE FROM flight_orders
UNION ALL SELECT 'aircraft', COUNT(DISTINCT KKN)::DOUBLE FROM flights
UNION ALL SELECT 'flight_ids', COUNT(DISTINCT KNR)::DOUBLE FROM flights
