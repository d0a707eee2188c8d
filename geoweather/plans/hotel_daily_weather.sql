-- Every accepted hotel Id on every 'dummy'-keyed calendar day, with the mean
-- temperatures of the weather history rows in its geohash cell on that day.
-- DuckDB dialect; tables are views named after the input tables.
WITH hotel_msgs AS (
  SELECT DISTINCT topic_part, msg_offset, payload, arrival_ts FROM hotel_topic
),
hotel_raw AS (
  SELECT *,
    json_extract(payload, '$.Id') AS j_id,
    json_extract(payload, '$.Latitude') AS j_lat,
    json_extract(payload, '$.Longitude') AS j_lng
  FROM hotel_msgs
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND regexp_matches(payload, '\}\s*$')
    AND len(list_filter(json_keys(payload), lambda k: k NOT IN
        ('Id','Name','Country','City','Address','Latitude','Longitude','GeoHash'))) = 0
),
hotels AS (
  SELECT topic_part, msg_offset, arrival_ts,
    CAST(json_extract_string(payload, '$.Id') AS BIGINT) AS Id,
    json_extract_string(payload, '$.Name') AS Name,
    json_extract_string(payload, '$.Country') AS Country,
    json_extract_string(payload, '$.City') AS City,
    json_extract_string(payload, '$.Address') AS Address,
    CAST(json_extract_string(payload, '$.Latitude') AS DOUBLE) AS Latitude,
    CAST(json_extract_string(payload, '$.Longitude') AS DOUBLE) AS Longitude,
    json_extract_string(payload, '$.GeoHash') AS GeoHash
  FROM hotel_raw
  WHERE j_id IS NOT NULL AND json_type(j_id) <> 'NULL'
    AND regexp_matches(json_extract_string(payload, '$.Id'), '^-?[0-9]+$')
    AND (j_lat IS NULL OR json_type(j_lat) = 'NULL' OR json_type(j_lat) IN ('DOUBLE','BIGINT','UBIGINT')
         OR regexp_matches(json_extract_string(payload, '$.Latitude'), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
    AND (j_lng IS NULL OR json_type(j_lng) = 'NULL' OR json_type(j_lng) IN ('DOUBLE','BIGINT','UBIGINT')
         OR regexp_matches(json_extract_string(payload, '$.Longitude'), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
),
day_msgs AS (
  SELECT DISTINCT topic_part, msg_offset, msg_key, payload, arrival_ts FROM day_topic
),
days_ok AS (
  SELECT topic_part, msg_offset, msg_key, arrival_ts,
    json_extract_string(payload, '$.wthr_date') AS wthr_date,
    json_extract_string(payload, '$.year') AS year,
    json_extract_string(payload, '$.month') AS month,
    json_extract_string(payload, '$.day') AS day
  FROM day_msgs
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND regexp_matches(payload, '\}\s*$')
    AND len(list_filter(json_keys(payload), lambda k: k NOT IN ('wthr_date','year','month','day'))) = 0
),
calendar AS (
  SELECT wthr_date,
    arg_min(year, (arrival_ts, topic_part, msg_offset)) AS year,
    arg_min(month, (arrival_ts, topic_part, msg_offset)) AS month,
    arg_min(day, (arrival_ts, topic_part, msg_offset)) AS day
  FROM days_ok WHERE msg_key = 'dummy' AND wthr_date IS NOT NULL
  GROUP BY wthr_date
),
dims AS (
  SELECT Id,
    arg_min(struct_pack(Name, Country, City, Address, Latitude, Longitude, GeoHash),
            (arrival_ts, topic_part, msg_offset)) AS a
  FROM hotels GROUP BY Id
),
grid AS (
  SELECT avg_tmpr_c, avg_tmpr_f, wthr_date,
    CAST(floor((lng + 180.0) / 0.3515625) AS BIGINT) AS gx0,
    CAST(floor((lat + 90.0) / 0.17578125) AS BIGINT) AS gy0,
    lat, lng
  FROM weather_readings
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
),
grid2 AS (
  SELECT avg_tmpr_c, avg_tmpr_f, wthr_date,
    least(1023, greatest(0, gx0
      - CASE WHEN -180.0 + gx0 * 0.3515625 > lng THEN 1 ELSE 0 END
      + CASE WHEN -180.0 + (gx0 + 1) * 0.3515625 <= lng THEN 1 ELSE 0 END)) AS gx,
    least(1023, greatest(0, gy0
      - CASE WHEN -90.0 + gy0 * 0.17578125 > lat THEN 1 ELSE 0 END
      + CASE WHEN -90.0 + (gy0 + 1) * 0.17578125 <= lat THEN 1 ELSE 0 END)) AS gy
  FROM grid
),
bits AS (
  SELECT avg_tmpr_c, avg_tmpr_f, wthr_date,
    (((gx >> 9) & 1) << 19) + (((gy >> 9) & 1) << 18) + (((gx >> 8) & 1) << 17) + (((gy >> 8) & 1) << 16) +
    (((gx >> 7) & 1) << 15) + (((gy >> 7) & 1) << 14) + (((gx >> 6) & 1) << 13) + (((gy >> 6) & 1) << 12) +
    (((gx >> 5) & 1) << 11) + (((gy >> 5) & 1) << 10) + (((gx >> 4) & 1) << 9) + (((gy >> 4) & 1) << 8) +
    (((gx >> 3) & 1) << 7) + (((gy >> 3) & 1) << 6) + (((gx >> 2) & 1) << 5) + (((gy >> 2) & 1) << 4) +
    (((gx >> 1) & 1) << 3) + (((gy >> 1) & 1) << 2) + (((gx >> 0) & 1) << 1) + (((gy >> 0) & 1) << 0) AS b
  FROM grid2
),
readings AS (
  SELECT avg_tmpr_c, avg_tmpr_f, wthr_date,
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((b >> 15) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((b >> 10) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((b >> 5) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((b & 31) + 1 AS INTEGER), 1) AS cell
  FROM bits
),
counted AS (
  SELECT h.Id, r.wthr_date, r.avg_tmpr_c, r.avg_tmpr_f
  FROM hotels h JOIN readings r ON r.cell = h.GeoHash
)
SELECT d.Id, d.a.Name AS Name, d.a.Country AS Country, d.a.City AS City, d.a.Address AS Address,
  d.a.Latitude AS Latitude, d.a.Longitude AS Longitude, d.a.GeoHash AS GeoHash,
  avg(c.avg_tmpr_f) AS avg_tmpr_f, avg(c.avg_tmpr_c) AS avg_tmpr_c,
  k.wthr_date, k.year, k.month, k.day
FROM dims d CROSS JOIN calendar k
LEFT JOIN counted c ON c.Id = d.Id AND c.wthr_date = k.wthr_date
GROUP BY ALL
