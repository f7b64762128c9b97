WITH objects AS (
  SELECT log_ts, topic, payload FROM flight_messages
  WHERE topic IN ('flights', 'flight_orders') AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
declared AS (
  SELECT * FROM (VALUES ('FLA', 'string', TRUE), ('KKN', 'integer', FALSE), ('KNR', 'integer', TRUE),
    ('LSK', 'string', TRUE), ('SAA', 'string', TRUE), ('STT', 'integer', TRUE)) t(field, kind, required)
),
named AS (SELECT log_ts, topic, payload, unnest(json_keys(payload)) AS field FROM objects),
typed AS (
  SELECT log_ts, topic, field, CASE json_type(payload, '$."' || field || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL ELSE 'number' END AS json_type
  FROM named
),
found AS (
  SELECT log_ts, topic, field, json_type, CASE WHEN d.kind IS NULL THEN 'unknown' ELSE 'type' END AS issue
  FROM typed LEFT JOIN declared d USING (field) WHERE json_type IS NOT NULL AND d.kind IS DISTINCT FROM json_type
  UNION ALL
  SELECT log_ts, topic, field, 'absent', 'missing' FROM objects, declared
  WHERE topic = 'flights' AND required AND coalesce(json_type(payload, '$.' || field), 'NULL') = 'NULL'
)
SELECT CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS day, topic, field, json_type, issue, count(*) AS messages
FROM found GROUP BY ALL
