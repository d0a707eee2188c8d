-- Current value per key of the output changelog: each key's message with the
-- greatest offset, dropped when its payload is null (a deletion).
WITH msgs AS (
  SELECT DISTINCT topic_part, msg_offset, msg_key, payload FROM daily_changelog WHERE msg_key IS NOT NULL
),
latest AS (
  -- The payload is wrapped in a struct: arg_max skips null values, and a
  -- null payload (a deletion) must win when it is the newest.
  SELECT msg_key, arg_max({'p': payload}, (msg_offset, topic_part)).p AS payload
  FROM msgs GROUP BY msg_key
)
SELECT msg_key,
  TRY_CAST(json_extract_string(payload, '$.Id') AS BIGINT) AS Id,
  json_extract_string(payload, '$.Name') AS Name,
  json_extract_string(payload, '$.Country') AS Country,
  json_extract_string(payload, '$.City') AS City,
  json_extract_string(payload, '$.Address') AS Address,
  TRY_CAST(json_extract_string(payload, '$.Latitude') AS DOUBLE) AS Latitude,
  TRY_CAST(json_extract_string(payload, '$.Longitude') AS DOUBLE) AS Longitude,
  json_extract_string(payload, '$.GeoHash') AS GeoHash,
  TRY_CAST(json_extract_string(payload, '$.avg_tmpr_f') AS DOUBLE) AS avg_tmpr_f,
  TRY_CAST(json_extract_string(payload, '$.avg_tmpr_c') AS DOUBLE) AS avg_tmpr_c,
  json_extract_string(payload, '$.wthr_date') AS wthr_date,
  json_extract_string(payload, '$.year') AS year,
  json_extract_string(payload, '$.month') AS month,
  json_extract_string(payload, '$.day') AS day
FROM latest
WHERE payload IS NOT NULL
