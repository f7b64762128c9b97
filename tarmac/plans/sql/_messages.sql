-- Shared CTEs: messages conformed to the flight and order schemas, with a reason.
m AS (
  SELECT msg_id, topic, payload,
    CASE WHEN regexp_full_match(regexp_replace(coalesce(msg_key, ''), '^\s+|\s+$', '', 'g'), '[0-9]+')
      THEN TRY_CAST(regexp_replace(msg_key, '^\s+|\s+$', '', 'g') AS BIGINT) END AS k,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM flight_messages
),
t AS (
  SELECT *,
    json_type(obj, '$.FLA') AS t_fla, json_type(obj, '$.KKN') AS t_kkn, json_type(obj, '$.KNR') AS t_knr,
    json_type(obj, '$.LSK') AS t_lsk, json_type(obj, '$.SAA') AS t_saa, json_type(obj, '$.STT') AS t_stt
  FROM m
),
v AS (
  SELECT *,
    coalesce(t_fla, 'NULL') <> 'NULL' AS p_fla, coalesce(t_kkn, 'NULL') <> 'NULL' AS p_kkn,
    coalesce(t_knr, 'NULL') <> 'NULL' AS p_knr, coalesce(t_lsk, 'NULL') <> 'NULL' AS p_lsk,
    coalesce(t_saa, 'NULL') <> 'NULL' AS p_saa, coalesce(t_stt, 'NULL') <> 'NULL' AS p_stt
  FROM t
),
typed AS (
  SELECT *,
    (p_fla AND t_fla <> 'VARCHAR') OR (p_lsk AND t_lsk <> 'VARCHAR') OR (p_saa AND t_saa <> 'VARCHAR')
      OR (p_kkn AND t_kkn NOT IN ('BIGINT', 'UBIGINT')) OR (p_knr AND t_knr NOT IN ('BIGINT', 'UBIGINT'))
      OR (p_stt AND t_stt NOT IN ('BIGINT', 'UBIGINT')) AS bad_type,
    json_extract_string(obj, '$.FLA') AS FLA, TRY_CAST(json_extract(obj, '$.KKN') AS BIGINT) AS KKN,
    TRY_CAST(json_extract(obj, '$.KNR') AS BIGINT) AS KNR, json_extract_string(obj, '$.LSK') AS LSK,
    json_extract_string(obj, '$.SAA') AS SAA, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(json_extract(obj, '$.STT') AS BIGINT)) AS STT
  FROM v
),
classified AS (
  SELECT *, CASE
    WHEN topic IS NULL OR topic NOT IN ('flights', 'flight_orders') THEN 'topic'
    WHEN k IS NULL THEN 'key'
    WHEN payload IS NULL AND topic = 'flights' THEN NULL
    WHEN payload IS NULL THEN 'tombstone'
    WHEN obj IS NULL THEN 'json'
    WHEN topic = 'flights' AND NOT (p_fla AND p_knr AND p_lsk AND p_saa AND p_stt) THEN 'missing'
    WHEN bad_type THEN 'type'
  END AS reason
  FROM typed
),
