-- Counts, sums and means of both temperatures per geohash cell and date of
-- the weather history; rows without a cell are left out.  DuckDB dialect.
WITH grid AS (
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
)
SELECT cell, wthr_date,
  CAST(count(*) AS BIGINT) AS readings,
  CAST(count(avg_tmpr_c) AS BIGINT) AS n_c, sum(avg_tmpr_c) AS sum_c,
  CASE WHEN count(avg_tmpr_c) > 0 THEN sum(avg_tmpr_c) / count(avg_tmpr_c) END AS mean_c,
  CAST(count(avg_tmpr_f) AS BIGINT) AS n_f, sum(avg_tmpr_f) AS sum_f,
  CASE WHEN count(avg_tmpr_f) > 0 THEN sum(avg_tmpr_f) / count(avg_tmpr_f) END AS mean_f
FROM readings
GROUP BY cell, wthr_date
