-- Weather history rows stored more than once, with their number of copies.
-- DuckDB dialect; GROUP BY treats nulls as equal.
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, CAST(count(*) AS BIGINT) AS copies
FROM weather_readings
GROUP BY lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day
HAVING count(*) > 1
